SELECT decade, count(*) AS movie_count, CAST(sum(BoxOfficeParsed) AS BIGINT) AS total_gross, max(BoxOfficeParsed) AS max_gross,
       CAST(sum(BoxOfficeParsed) AS DOUBLE) / count(*) AS avg_gross
FROM movies WHERE decade IS NOT NULL AND BoxOfficeParsed IS NOT NULL
GROUP BY decade
