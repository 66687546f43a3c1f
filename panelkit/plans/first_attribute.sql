SELECT location, min({'d': date, 'v': human_development_index}).v AS human_development_index
FROM typed_panel
WHERE continent IS NOT NULL AND human_development_index IS NOT NULL AND date IS NOT NULL
GROUP BY location
