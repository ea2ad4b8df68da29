-- Each document's importance weight towards the benchmark, its noisy score and its rank in a draw of a tenth.
-- It needs a function crc32(VARCHAR) that returns the unsigned checksum of the UTF-8 bytes.
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), features AS (
    SELECT * FROM words JOIN (SELECT word, crc32(word) % 10000 AS bucket FROM words GROUP BY word) USING (word)
), counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS raw, count(*) FILTER (is_target)::DOUBLE AS wanted
    FROM features
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((wanted + 1) * (sum(raw) OVER () + 10000)
                                   / ((raw + 1) * (sum(wanted) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / n_features), 0)::BIGINT AS weight
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT *, weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE)
                                            / 4294967296)))::BIGINT AS score
    FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
