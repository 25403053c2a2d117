"""Independent DuckDB SQL reference implementations of selected corpus queries, used in tests.

The quality rule and language model queries cover only the model-independent columns.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
), digests AS (
    SELECT *, sha1(payload) AS hex FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       IF(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM digests
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(len(words) - 2)) AS start,
           unnest([words[i + 1:i + 3] FOR i IN range(len(words) - 2)]) AS three
    FROM split
), repeated AS (
    SELECT row_no, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT row_no, count(DISTINCT place) AS n_places FROM repeated GROUP BY row_no)
    USING (row_no)
"""

UNIGRAM_SCORES_SQL = r"""
WITH folds AS (
    -- CRC-32 of the id's digits, one bit at a time.
    SELECT row_number() OVER () AS row_no, doc_id, text,
           xor(4294967295, list_reduce(
               [4294967295] || flatten([[(ascii(digit)::BIGINT >> i) % 2 FOR i IN range(8)]
                                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, b: xor(crc >> 1, xor(crc, b) % 2 * 3988292384))) % 10 = 0 AS held_out
    FROM documents
), tokens AS MATERIALIZED (
    SELECT row_no, doc_id, held_out, unnest(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS n_words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (train_tokens + 0.1 * (n_words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
"""

TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^.,;:!?\x0A-\x0D]+')) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, size, unnest([array_to_string(words[i + 1:i + size], ' ')
                                   FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY lang, phrase, size HAVING f >= 30
), nested AS (
    SELECT lang, phrase
    FROM (
        SELECT lang, f AS outer_f, unnest([array_to_string(words[i + 1:i + length], ' ')
                                           FOR i IN range(size - length + 1)]) AS phrase
        FROM (SELECT *, unnest(range(2, size)) AS length FROM counts)
    ) JOIN counts USING (lang, phrase)
    WHERE 100::HUGEINT * outer_f >= 80::HUGEINT * f
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM counts) AS cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
ANTI JOIN nested USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
