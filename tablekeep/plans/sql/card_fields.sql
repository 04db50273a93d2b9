SELECT code,
       'http://www.countryflags.io/' || coalesce(code2, '') || '/flat/64.png' AS flag_url,
       coalesce(name, '') AS title,
       coalesce(continent, '') AS subtitle,
       coalesce(CAST(CAST(population AS BIGINT) AS VARCHAR), '') || ' habs' AS label
FROM country
