-- levenshtein counts bytes, so each pair is first spelt with one ASCII character per code point.
WITH named AS (
    SELECT DISTINCT merchant_id, kyc_status,
           split(translate(trim(merchant_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS letters
    FROM merchants WHERE merchant_id IS NOT NULL AND trim(merchant_name, ' ') <> ''
), pairs AS (
    SELECT a.merchant_id, b.merchant_id AS listed_id, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a, named b
    WHERE a.kyc_status IN ('PENDING', 'REVIEW') AND b.kyc_status = 'REJECTED' AND abs(len(a.letters) - len(b.letters)) <= 3
), distances AS (
    SELECT merchant_id, listed_id, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')) AS distance
    FROM pairs
), nearest AS (
    SELECT * FROM distances WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY distance, listed_id) = 1
)
SELECT DISTINCT merchant_id, listed_id AS matched_merchant_id, CAST(distance AS INTEGER) AS edit_distance
FROM named LEFT JOIN nearest USING (merchant_id)
WHERE kyc_status IN ('PENDING', 'REVIEW')
