"""Brute-force DuckDB SQL reference implementations of the deduplication and collocation queries."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

REMOVE_REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 48)) AS start FROM docs),
windows AS (SELECT doc_id, start, md5(array_to_string(words[start:start + 49], ' ')) AS passage FROM starts),
repeats AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM docs WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM split),
frequent AS (
    SELECT lang, words[start:start + more] AS words, count(*) AS a
    FROM starts, range(5) AS lengths(more) WHERE start + more <= len(words) GROUP BY 1, 2 HAVING a >= 100
),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
nested AS (
    SELECT lang, words[low:high] AS words, a FROM frequent, range(1, 6) AS lows(low), range(1, 6) AS highs(high)
    WHERE low < high AND high <= len(frequent.words) AND high - low + 1 < len(frequent.words)
),
free AS (FROM frequent ANTI JOIN nested USING (lang, words, a)),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM free),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, tail.a AS r, n,
           ((1000::HUGEINT * c.a * n) // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
