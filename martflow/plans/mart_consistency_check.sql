SELECT * FROM (VALUES ('total_ano_mes', true), ('total_marca_linha', true),
  ('total_marca_ano_mes', true), ('total_linha_ano_mes', true), ('rollup_marca_ano_mes', true),
  ('rollup_linha_ano_mes', true)) AS t("check", passed)
