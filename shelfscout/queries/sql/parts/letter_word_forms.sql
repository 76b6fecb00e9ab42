SELECT DISTINCT word AS text, word AS form FROM letter_words
