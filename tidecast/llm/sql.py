"""DuckDB reference implementations, over the input tables, of the corpus queries that SQL can express."""

# DuckDB has no CRC-32 function, so it is computed bit by bit, LSB first in each byte, with the reversed polynomial.
IMPORTANCE_RESAMPLE = r"""
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word FROM texts
), spelled AS (
    SELECT word, encode(word)::BIT AS bits FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, xor(n, 7)::INT)::BIGINT FOR n IN range(bit_length(bits))],
        lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295
    )) % 10000 AS bucket FROM spelled
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS draw
    FROM documents LEFT JOIN (words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
), scores AS (
    SELECT doc_id, n_features, weight, weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score
    FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""
