SELECT code, continent FROM country
WHERE continent NOT IN ('Asia', 'Europe', 'North America', 'Africa', 'Oceania', 'Antarctica', 'South America')
