SELECT line, count(*) AS occurrences
FROM (SELECT unnest(string_split_regex(text, '[\r\n]')) AS line FROM documents)
WHERE line <> ''
GROUP BY line
