WITH records AS {{json_source}}
SELECT response_id, pos,
       'http://www.countryflags.io/' || coalesce(code2, '') || '/flat/64.png' AS flag_url,
       coalesce(name, '') AS title,
       coalesce(continent, '') AS subtitle,
       coalesce(CAST(population AS VARCHAR), '') || ' habs' AS label
FROM records
