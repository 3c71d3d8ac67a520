WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counts AS (
    SELECT lang, words[first:first + width - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS first
          FROM (SELECT *, unnest([1, 2, 3]) AS width FROM pieces))
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 10
), scored AS (
    SELECT c.lang, c.words, phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
), nested AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM nested x WHERE x.lang = s.lang AND x.words = s.words AND 100 * x.a >= 50 * s.a)
QUALIFY rank <= 2000
