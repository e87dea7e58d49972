"""DuckDB reference queries for the parts of the corpus jobs' output that can be reproduced exactly."""

# DuckDB has no CRC-32 function, so compute it bit by bit. 3988292384 is the reflected polynomial.
_ID_CRC32 = """
    xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)),
        4294967295
    ))
"""

_ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

UNIGRAM_SCORES = rf"""
WITH sides AS (
    SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out, translate(coalesce(text, ''), {_ASCII_CASES}) AS text FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token FROM sides
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

URL_RULE_VERDICTS = f"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_CASES}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
)
SELECT page_id, host, path,
       arg_max(domain || prefix, length(domain || prefix)) AS rule,
       arg_max(verdict, length(domain || prefix)) AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
