-- Effects of five text filters per source, filter order and step, counted document by document.
WITH texts AS (
    SELECT d.doc_id, coalesce(d.source, '') AS part, coalesce(d.text, '') AS text,
           regexp_extract_all(coalesce(d.text, ''), '[^ \x09-\x0D]+') AS words,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM documents d LEFT JOIN labels l USING (doc_id)
), failed AS (
    SELECT part, good, toxic, list_concat(
        CASE WHEN len(words) < 200 THEN ['A'] ELSE [] END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN ['B'] ELSE [] END,
        CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN ['C'] ELSE [] END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN ['D'] ELSE [] END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN ['E'] ELSE [] END) AS fails
    FROM texts
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step, substr(filter_order, step, 1) AS letter, string_split(substr(filter_order, 1, step - 1), '') AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), cells AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failed GROUP BY ALL
), judged AS (
    SELECT *, list_contains(fails, letter) AS fail, list_has_any(fails, before) AS gone FROM cells, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           coalesce(sum(n) FILTER (NOT fail AND NOT gone), 0) AS kept,
           coalesce(sum(n) FILTER (fail AND NOT gone), 0) AS removed,
           coalesce(sum(n) FILTER (fail AND gone), 0) AS redundant,
           coalesce(sum(n) FILTER (fail AND len(fails) = 1), 0) AS unique_fails,
           coalesce(sum(good) FILTER (fail AND NOT gone), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (fail AND NOT gone), 0) AS toxic_lost
    FROM judged GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM counted
