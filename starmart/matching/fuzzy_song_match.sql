-- DuckDB's levenshtein counts bytes, so each pair of titles is first respelled with one byte per code point.
WITH played AS (
    SELECT DISTINCT artist, song, length,
           trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ') AS name,
           string_split(trim(regexp_replace(lower(nfc_normalize(song)), ' +', ' ', 'g'), ' '), '') AS heard
    FROM ${plays} WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
), catalog AS (
    SELECT song_id, duration,
           trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ') AS name,
           string_split(trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' '), '') AS listed
    FROM song_records WHERE song_id IS NOT NULL AND title IS NOT NULL
), pairs AS (
    SELECT *, abs(duration - length) AS apart, list_distinct(heard || listed) AS alphabet
    FROM played JOIN catalog USING (name) WHERE abs(duration - length) <= 2
), measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN heard IF c != ''], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN listed IF c != ''], ''))::INTEGER AS title_distance
    FROM pairs
), best AS (
    SELECT DISTINCT ON (artist, song, length) * FROM measured WHERE title_distance <= 2
    ORDER BY title_distance, apart, song_id
)
SELECT artist, song, length, song_id, title_distance FROM played LEFT JOIN best USING (artist, song, length)
