"""DuckDB reference implementations of the queries that can be expressed in plain SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, list(number) OVER onward AS numbers, list(content) OVER onward AS contents
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[size] AS last_line, contents[:size] AS run
    FROM (SELECT *, unnest(generate_series(1, len(numbers))) AS size FROM ahead)
    WHERE size = 3 OR len(regexp_split_to_array(array_to_string(run, ' '), '[ \t]+')) >= 50
), later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, 1 AS gone
    FROM later
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0)::INTEGER AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
