"""DuckDB statements for the parts of the corpus queries that can be expressed in plain SQL."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

WORD_AND_LINE_COUNTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT number, place, list(word) OVER (
               PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY len(five) = 5),
repeats AS (
    SELECT number, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT number, unnest(range(place, place + 5)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY number, five) > 1))
    GROUP BY number)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (number)
"""

# Requires a `held_out_ids` table with a single `doc_id` column, because DuckDB has no CRC-32.
ADD_ONE_SCORES = f"""
WITH lowered AS (
    SELECT row_number() OVER () AS number, doc_id,
           coalesce(doc_id IN (FROM held_out_ids), false) AS held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS MATERIALIZED (
    SELECT number, doc_id, held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1)
                 / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY number, doc_id, held_out
"""
