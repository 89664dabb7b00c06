SELECT row_number() OVER (ORDER BY count(*) DESC, primary_language)::INT AS rank, primary_language, count(*) AS nb_repos
FROM clean_repos
WHERE primary_language <> 'Unknown'
GROUP BY primary_language
QUALIFY rank <= 15
