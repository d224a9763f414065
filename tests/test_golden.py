"""The nine standard reports on a hand-checked seven-movie catalog."""

from __future__ import annotations

import pytest

from cinemetric.plans import reports
from cinemetric.plans.etl import CatalogLoad
from tests.golden import EXPECTED, golden_inputs


@pytest.fixture(scope="module")
def load(spark):
    return CatalogLoad(golden_inputs(spark))


def run(name, load):
    tables = {"movies": load.movies, "ratings": load.ratings, "genres": load.genres, "movie_genres": load.movie_genres}
    calls = {
        "top_rated_movie": lambda: reports.top_rated_movie(load.movies_base, load.totals),
        "top_genres": lambda: reports.top_genres(load.totals, load.named_links),
        "top_director": lambda: reports.top_director(load.movies),
        "ratings_by_year": lambda: reports.ratings_by_year(load.movies_base, load.totals),
        "most_rated_movies": lambda: reports.most_rated_movies(load.movies_base, load.totals),
        "genres_by_decade": lambda: reports.genres_by_decade(load.movies_base, load.named_links),
        "top_external_scores": lambda: reports.top_external_scores(load.movies),
        "table_counts": lambda: reports.table_counts(tables),
        "enrichment_coverage": lambda: reports.enrichment_coverage(load.movies),
    }
    return [tuple(r) for r in calls[name]().collect()]


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(load, name):
    assert run(name, load) == EXPECTED[name]


def test_genre_dimension_and_bridge(load):
    assert [tuple(r) for r in load.genres.orderBy("genre_id").collect()] == [
        (1, "Comedy"), (2, "Drama"), (3, "Noir"), (4, "Sci-Fi")
    ]
    links = sorted(tuple(r) for r in load.movie_genres.collect())
    assert links == [(1, 1), (1, 2), (2, 2), (3, 1), (3, 4), (4, 3), (5, 2)]


def test_missing_title_is_unknown_and_not_looked_up(load):
    row = load.movies.where("movieId = 7").first()
    assert (row["title"], row["clean_title"], row["genres"]) == ("Unknown", "Unknown", "")
    assert all(row[f] == "N/A" for f in ("Director", "Plot", "BoxOffice", "Runtime", "Country", "imdbRating"))


def test_json_null_director_stays_null(load):
    assert load.movies.where("movieId = 6").first()["Director"] is None
    assert load.movies.where("movieId = 1").first()["BoxOfficeParsed"] == 1234567
    assert load.movies.where("movieId = 3").first()["BoxOfficeParsed"] == 3000000000
    assert load.movies.where("movieId = 4").first()["BoxOfficeParsed"] is None
