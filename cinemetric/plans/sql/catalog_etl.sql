SELECT movieId, title, clean_title, year, decade, genres, Director, Plot, BoxOffice, BoxOfficeParsed, Runtime, Country, imdbRating
FROM movies
