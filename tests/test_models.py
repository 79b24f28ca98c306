import math

import pytest
from pyspark.sql import functions as F

from table_checks import duck, tables_dir
from reelrank.plans import models
from reelrank.sources import tables


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bias_fit_matches_result_sql(spark, which):
    t = tables_dir(which)
    got = {r.movie_id: (r.ratings, r.movie_bias, r.baseline) for r in models.fit_rating_biases(spark, t).collect()}
    want = {r[0]: r[1:] for r in duck(t).execute(models.FIT_RATING_BIASES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for k, (n, b, base) in want.items():
        assert got[k][0] == n
        assert math.isclose(got[k][1], b, abs_tol=1e-9) and math.isclose(got[k][2], base, abs_tol=1e-9)


def _within(estimate, exact, small, share):
    return abs(estimate - exact) <= max(small, share * exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_distinct_raters_within_allowed_error(spark, which):
    t = tables_dir(which)
    got = {r.movie_id: r.raters for r in models.approx_distinct_raters_per_movie(spark, t).collect()}
    exact = dict(duck(t).execute("SELECT movie_id, count(DISTINCT user_id) FROM user_ratings "
                                 "WHERE movie_id IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    close = sum(_within(got[k], v, 2, 0.05) for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(_within(got[k], v, 5, 0.2) for k, v in exact.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_daily_raters_within_allowed_error(spark, which):
    t = tables_dir(which)
    got = {r.day: r.users for r in models.approx_daily_active_raters(spark, t).collect()}
    exact = dict(duck(t).execute("""
        SELECT CAST(rated_at AS DATE), count(DISTINCT user_id) FROM (
          SELECT * FROM rating_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
        WHERE rated_at IS NOT NULL GROUP BY 1""").fetchall())
    assert got.keys() == exact.keys()
    assert sum(_within(got[k], v, 2, 0.05) for k, v in exact.items()) >= 0.95 * len(exact)
    assert all(_within(got[k], v, 5, 0.2) for k, v in exact.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_median_rank_within_one_percent(spark, which):
    t = tables_dir(which)
    from reelrank.plans.best_rated import CLEAN_ROWS_SQL, MEANS_SQL
    per_genre = {}
    for genre, rating in duck(t).execute("WITH " + CLEAN_ROWS_SQL + "," + MEANS_SQL + """
            SELECT genre, rating FROM (SELECT DISTINCT genre, movie_id FROM clean) JOIN means USING (movie_id)
            """).fetchall():
        per_genre.setdefault(genre, []).append(rating)
    got = {r.genre: r.median_mean for r in models.approx_median_mean_by_genre(spark, t).collect()}
    assert got.keys() == per_genre.keys()
    for genre, values in per_genre.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[genre]) < 1e-12]
        assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_held_out_predictions_beat_movie_means(spark):
    t = tables_dir("sf0.01")
    pred = models.predict_held_out_ratings(spark, t)
    train, test = models.split_by_time(tables.user_ratings(spark, t))
    assert pred.count() == test.count()
    assert pred.where(F.col("prediction").isNull() | (F.col("prediction") < 0.5)
                      | (F.col("prediction") > 5.0)).count() == 0
    mu = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    means = train.groupBy("movie_id").agg(F.avg(F.col("rating").cast("double")).alias("m"))
    base = (test.join(means, "movie_id", "left")
            .agg(F.sqrt(F.avg((F.col("rating") - F.coalesce("m", F.lit(mu))) ** 2))).first()[0])
    model = pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert model <= 0.97 * base


def test_genre_suggestions_never_below_the_most_common_genre(spark):
    """Hold out the genres of a fifth of the tagged films and suggest them back.

    The first suggestion must hit a true genre at least as often as always naming
    the most common genre, the guess the model falls back to without evidence.
    """
    from reelrank.operators.genre_inference import suggest_genres, tagged_genres
    t = tables_dir("sf0.1")
    catalog = tables.movie_catalog(spark, t)
    known_all = tagged_genres(catalog)
    films = known_all.select("movie_id").distinct()
    held = films.where(F.abs(F.xxhash64("movie_id")) % 5 == 0)
    known = known_all.join(held, "movie_id", "left_anti")
    targets = catalog.join(held, "movie_id", "left_semi").select("movie_id", "title_year").dropDuplicates(["movie_id"])
    suggested = suggest_genres(catalog, tables.user_ratings(spark, t), targets, known)
    truth = known_all.join(held, "movie_id", "left_semi").groupBy("movie_id").agg(F.collect_set("genre").alias("g"))
    scored = suggested.join(truth, "movie_id").select(
        F.array_contains("g", F.col("suggestions")[0]["genre"]).alias("hit"), "g")
    accuracy = scored.agg(F.avg(F.col("hit").cast("double"))).first()[0]
    top_genre = known.groupBy("genre").count().orderBy(F.desc("count")).first()["genre"]
    baseline = scored.agg(F.avg(F.array_contains("g", top_genre).cast("double"))).first()[0]
    assert accuracy >= baseline


def test_infer_missing_genres_covers_every_untagged_film(spark):
    t = tables_dir("sf0.01")
    got = models.infer_missing_genres(spark, t).collect()
    want = duck(t).execute("SELECT count(DISTINCT movie_id) FROM movie_catalog "
                           "WHERE genres = '(no genres listed)'").fetchall()[0][0]
    assert len(got) == want and len({r.movie_id for r in got}) == want
    assert all(len(r.suggestions) == 3 for r in got)


def test_genres_without_support_rank_below_supported_ones(spark):
    from reelrank.operators.genre_inference import suggest_genres
    # Made-up films: "Moon" goes with Sci-Fi; the last film has neither raters nor known words.
    titles = [(k, "Moon" if k < 3 else "Road", "") for k in range(6)] + [(10, "Moon", ""), (11, "Zebra", "")]
    catalog = spark.createDataFrame(titles, "movie_id bigint, title_year string, genres string")
    known = spark.createDataFrame([(k, "Sci-Fi" if k < 3 else "Drama", 1.0) for k in range(6)], "movie_id bigint, genre string, weight double")
    ratings = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    found = suggest_genres(catalog, ratings, catalog.where("movie_id >= 10").select("movie_id", "title_year"), known)
    got = {r.movie_id: [s.genre for s in r.suggestions] for r in found.collect()}
    assert got == {10: ["Sci-Fi", "Drama"], 11: ["Drama", "Sci-Fi"]}


def test_recommendations_match_brute_force(spark):
    from reelrank.operators.recommend import recommend_unseen
    # Made-up ratings: user 1 has seen the top films, user 2 a scattered few, user 3 only an orphan.
    films = spark.createDataFrame([(m,) for m in range(1, 31)], "movie_id bigint")
    biases = spark.createDataFrame([(m, float((m * 7) % 13) - 6.0) for m in range(1, 31)],
                                   "movie_id bigint, movie_bias double")
    users = spark.createDataFrame([(1, 0.5), (2, -0.25)], "user_id bigint, user_bias double")
    order = sorted(range(1, 31), key=lambda m: (-(float((m * 7) % 13) - 6.0), m))
    seen = {1: set(order[:12]) | {order[20]}, 2: {order[1], order[4], order[5], order[17]}, 3: set()}
    rows = [(u, m, 4.0) for u, ms in seen.items() for m in ms] + [(3, 999, 3.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    got = sorted((r.user_id, r.rank, r.movie_id) for r in recommend_unseen(ratings, films, 3.0, biases, users).collect())
    want = sorted((u, k + 1, m) for u in seen for k, m in enumerate([m for m in order if m not in seen[u]][:10]))
    assert got == want


def test_recommendations_are_unseen_catalog_films(spark):
    t = tables_dir("sf0.01")
    recs = models.recommend_movies_for_users(spark, t)
    ratings = tables.user_ratings(spark, t)
    seen = ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id").distinct()
    assert recs.join(seen, ["user_id", "movie_id"], "left_semi").count() == 0
    catalog = tables.movie_catalog(spark, t).select("movie_id").distinct()
    assert recs.join(catalog, "movie_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("movie_id").alias("d"))
    assert per_user.where((F.col("n") != F.col("d")) | (F.col("n") > 10)).count() == 0
    assert per_user.count() == ratings.select("user_id").distinct().count()


def test_distinct_counts_hold_no_sketch_for_small_groups(spark):
    from reelrank.operators.estimates import approx_distinct_by
    rows = spark.range(120_000).selectExpr("IF(id < 100000, 0, id DIV 10) AS movie_id", "IF(id < 100000, id DIV 2, id) AS user_id")
    found = approx_distinct_by(rows, ["movie_id"], "user_id", "raters")
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.movie_id: r.raters for r in found.collect()}
    assert abs(got.pop(0) - 50_000) < 2_500
    assert len(got) == 2000 and all(abs(n - 10) <= 2 for n in got.values())


def test_seen_films_far_down_are_not_sorted(spark):
    from reelrank.operators.recommend import seen_near_the_top
    ratings = spark.range(1000).selectExpr("id % 100 AS user_id", "id AS movie_id")
    ranks = spark.range(1000).selectExpr("id AS movie_id", "id + 1 AS grank")
    assert {r.movie_id for r in seen_near_the_top(ratings, ranks, 10).collect()} == set(range(19))


def test_sweeps_read_lists_of_bounded_length(spark):
    from reelrank.operators import biases
    # One made-up movie is rated by everyone, the others by few.
    rated = spark.range(3000).selectExpr("id % 1000 AS user_id", "IF(id < 1000, 0, id % 70 + 1) AS movie_id", "CAST(id % 5 + 1 AS DECIMAL(5,2)) AS rating")
    movies, users = biases.rating_totals(rated, "movie_id", 3.0, 100), biases.rating_totals(rated, "user_id", 3.0, 100)
    lists = biases.rated_lists(rated, movies, "movie_id", "user_id")
    sizes = [len(r.rated) for r in lists.where("movie_id = 0").collect()]
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 200
    assert lists.count() == 80
    offsets = biases.next_offsets(users, "user_id", 10.0, lists, movies.withColumn("offset", F.col("movie_id") / 100), "movie_id")
    want = {}
    for r in rated.collect():
        want[r.user_id] = want.get(r.user_id, 0) + float(r.rating) - 3.0 - r.movie_id / 100
    assert {r.user_id: r.offset for r in offsets.collect()} == pytest.approx({user: total / 13 for user, total in want.items()})


def test_sweeps_move_sums_of_cells_and_no_ratings(spark):
    from reelrank.operators import biases
    # 200 made-up users rate 100 movies each, in an order that spreads every user over all tasks.
    rated = spark.range(20_000).selectExpr("id % 200 AS user_id", "id DIV 200 AS movie_id", "CAST(id % 5 + 1 AS DECIMAL(5,2)) AS rating")
    movies, users = biases.rating_totals(rated, "movie_id", 3.0), biases.rating_totals(rated, "user_id", 3.0)
    lists = biases.rated_lists(rated, movies, "movie_id", "user_id", biases.GROUPS)
    assert {r.n for r in lists.groupBy("movie_id").agg(F.countDistinct("cell").alias("n")).collect()} == {biases.GROUPS["user_id"]}
    assert {r.n for r in lists.select("cell", F.explode("rated").alias("user_id")).groupBy("user_id").agg(F.countDistinct("cell").alias("n")).collect()} == {biases.GROUPS["movie_id"]}
    spark.conf.set(biases.ALL_KEYS, "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        offsets = biases.next_offsets(users, "user_id", 10.0, lists, movies.withColumn("offset", F.col("movie_id") / 100), "movie_id", biases.GROUPS)
        plan = offsets._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.unset(biases.ALL_KEYS)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(k for k, line in enumerate(plan) if "InMemoryTableScan" in line)
    join = max(k for k, line in enumerate(plan[:scan]) if "Join" in line)
    assert not any("Exchange" in line for line in plan[join:scan])
    want = {}
    for r in rated.collect():
        want[r.user_id] = want.get(r.user_id, 0) + float(r.rating) - 3.0 - r.movie_id / 100
    assert {r.user_id: r.offset for r in offsets.collect()} == pytest.approx({user: total / 110 for user, total in want.items()})
    lists.unpersist()
