SELECT id, field, pos, token, kind FROM field_texts JOIN tokens USING (text)
