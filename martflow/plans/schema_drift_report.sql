WITH f AS (
    SELECT file_id, path, header, ['ID_MARCA', 'MARCA', 'ID_LINHA', 'LINHA', 'DATA_VENDA', 'QTD_VENDA'] AS std,
           ['id_marca', 'marca', 'id_linha', 'linha', 'data_venda', 'qtd_venda'] AS std_lower
    FROM workbook_files WHERE starts_with(path, 'files/Base'))
SELECT file_id, path,
       [s FOR s IN std IF NOT list_contains(list_transform(header, lambda h: lower(h)), lower(s))] AS missing,
       [h FOR h IN header IF NOT list_contains(std_lower, lower(h))] AS extra,
       len([h FOR h IN header IF list_contains(std_lower, lower(h)) AND NOT list_contains(std, h)]) > 0 AS case_differs,
       [list_position(std_lower, lower(h)) FOR h IN header IF list_contains(std_lower, lower(h))]
         <> list_sort([list_position(std_lower, lower(h)) FOR h IN header IF list_contains(std_lower, lower(h))]) AS reordered
FROM f
