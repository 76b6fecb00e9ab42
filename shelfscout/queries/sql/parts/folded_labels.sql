SELECT text, folded AS form FROM folds WHERE text IN (SELECT unnest([name, brand]) FROM catalog)
