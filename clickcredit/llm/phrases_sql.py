"""Reference SQL (DuckDB dialect) for :mod:`clickcredit.llm.phrases`, over a view named ``documents``: counts every word sequence."""

COLLOCATIONS_SQL = r"""
WITH piece AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), word AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM piece
), place AS (
    SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM word
), counted AS (
    SELECT lang, w[i:i + size - 1] AS p, count(*) AS a
    FROM place, range(1, 5) AS s(size) WHERE i + size - 1 <= len(w) GROUP BY ALL
), candidate AS (
    SELECT * FROM counted WHERE len(p) > 1 AND a >= 30
), cut AS (
    SELECT c.lang, c.p, c.a, k, l.a AS l, r.a AS r, CAST((CAST(2000000 AS HUGEINT) * c.a) // (l.a + r.a) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(p))) AS k FROM candidate) c
    JOIN counted l ON l.lang = c.lang AND l.p = c.p[1:k]
    JOIN counted r ON r.lang = c.lang AND r.p = c.p[k + 1:]
), worst AS (
    SELECT * FROM cut QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1
), inside AS (
    SELECT lang, p[i:i + size - 1] AS p, max(a) AS a
    FROM (SELECT *, unnest(range(1, len(p))) AS i FROM candidate), range(2, 4) AS s(size)
    WHERE size < len(p) AND i + size - 1 <= len(p) GROUP BY ALL
)
SELECT w.lang, row_number() OVER (PARTITION BY w.lang ORDER BY score DESC, w.a DESC, array_to_string(w.p, ' ')) AS rank,
       array_to_string(w.p, ' ') AS phrase, w.a, w.l, w.r, n, score
FROM worst w LEFT JOIN inside i ON i.lang = w.lang AND i.p = w.p
JOIN (SELECT lang, CAST(sum(len(w)) AS BIGINT) AS n FROM word GROUP BY lang) t ON t.lang = w.lang
WHERE i.a IS NULL OR 100 * i.a < 80 * w.a
QUALIFY rank <= 2000"""
