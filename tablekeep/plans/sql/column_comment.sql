SELECT * FROM (VALUES
  ('code', NULL), ('name', NULL), ('continent', NULL), ('region', NULL), ('surface_area', NULL),
  ('indep_year', NULL), ('population', NULL), ('life_expectancy', NULL),
  ('gnp', 'GNP is Gross national product'), ('gnp_old', NULL), ('local_name', NULL),
  ('government_form', NULL), ('head_of_state', NULL), ('capital', NULL), ('code2', NULL)
) AS t(column_name, comment)
