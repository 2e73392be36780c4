"""Simple DuckDB SQL reference implementations of the predefined corpus queries."""

EXACT_DUPLICATES = """
    WITH digests AS (
        SELECT doc_id, sha256(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
        FROM documents)
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM digests WINDOW equal AS (PARTITION BY text_sha256)"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
    WITH lines AS (
        SELECT doc_id, source, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                  generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM documents)),
    judged AS (
        SELECT *, content IN (
            SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5) AS goes
        FROM lines),
    cleaned AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS rest,
            count(*) FILTER (goes) AS removed
        FROM judged GROUP BY doc_id)
    SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars, coalesce(removed, 0) AS lines_removed
    FROM documents LEFT JOIN cleaned USING (doc_id)"""
