"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT row_number() OVER () AS page_no, page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY length(rule) DESC) = 1
"""


def build_prefix_trie_sql(turns_table: str, ids_table: str) -> str:
    """Build SQL for the trie of all prefixes of the conversations in ``ids_table``. Turn order must have no ties."""
    return f"""
    WITH paths AS (
        SELECT conv_id, list((coalesce(role, ''), coalesce(text, '')) ORDER BY turn NULLS FIRST) AS path
        FROM {turns_table} GROUP BY conv_id
    ),
    prefixes AS (
        SELECT conv_id, depth, whole[:depth] AS prefix, depth = len(whole) AS ends
        FROM (
            SELECT conv_id, coalesce(path, []) AS whole, unnest(range(len(whole) + 1)) AS depth
            FROM (SELECT DISTINCT conv_id FROM {ids_table} WHERE conv_id IS NOT NULL) LEFT JOIN paths USING (conv_id)
        )
    ),
    nodes AS (
        SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
            CASE WHEN depth > 0 THEN prefix[:depth - 1] END AS parent,
            sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
        FROM prefixes GROUP BY prefix, depth
    ),
    families AS (SELECT parent AS prefix, count(*) AS n_children FROM nodes GROUP BY parent),
    subtrees AS (
        SELECT top AS prefix, count_if(n_children IS NULL)::BIGINT AS n_leaves, coalesce(sum(saved), 0)::BIGINT AS saved
        FROM (
            SELECT unnest([prefix[:d] FOR d IN range(depth + 1)]) AS top, n_children,
                (n_convs - 1) * strlen(prefix[depth][2]) AS saved
            FROM nodes LEFT JOIN families USING (prefix)
        ) GROUP BY top
    )
    SELECT n.conv_id, n.depth, p.conv_id AS parent_conv_id, n.n_convs, coalesce(n_children, 0) AS n_children, n_leaves,
        saved AS saved_tokens, n.ends_sha256
    FROM nodes n JOIN subtrees USING (prefix) LEFT JOIN families USING (prefix) LEFT JOIN nodes p ON p.prefix = n.parent
    """


CONVERSATION_PREFIXES = build_prefix_trie_sql("conversations", "conversations")
