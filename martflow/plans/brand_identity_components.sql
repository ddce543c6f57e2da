WITH RECURSIVE raw AS (
    SELECT s.ID_MARCA, s.MARCA
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
k AS (SELECT ID_MARCA, CASE WHEN trim(MARCA) = '' THEN NULL ELSE lower(nfc_normalize(trim(MARCA))) END AS brand_key FROM raw),
nodes AS (
    SELECT DISTINCT 'id' AS kind, CAST(ID_MARCA AS VARCHAR) AS node FROM k WHERE ID_MARCA IS NOT NULL
    UNION SELECT DISTINCT 'name', brand_key FROM k WHERE brand_key IS NOT NULL
),
links AS (SELECT DISTINCT 'id:' || CAST(ID_MARCA AS VARCHAR) AS a, 'name:' || brand_key AS b FROM k
          WHERE ID_MARCA IS NOT NULL AND brand_key IS NOT NULL),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(start, node) AS (
    SELECT kind || ':' || node, kind || ':' || node FROM nodes
    UNION
    SELECT r.start, e.b FROM reach r JOIN edges e ON r.node = e.a
),
comp AS (SELECT start, min(node) AS component FROM reach GROUP BY start),
named AS (SELECT c.component, min(substr(c.start, 6)) AS g FROM comp c WHERE starts_with(c.start, 'name:') GROUP BY c.component)
SELECT n.kind, n.node, coalesce(named.g, n.node) AS "group"
FROM nodes n JOIN comp c ON c.start = n.kind || ':' || n.node LEFT JOIN named ON named.component = c.component
