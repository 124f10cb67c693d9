"""Named jobs over a folder of the store's tables.

Each function takes a SparkSession and the folder holding
``game_catalogue``, ``play_log``, ``catalogue_lines`` and ``log_lines`` and
returns a DataFrame.  Shared stages (deduplicated log, combined table,
split, fitted models) come from :mod:`engagekit.plans.pipeline`, so running
many jobs in one application computes each stage once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.columns import exact_hours_sum
from engagekit.operators import dedupe, explore, models, profile, similar, split, tuning
from engagekit.operators import recommend as rec
from engagekit.operators import error_ranges, growing
from engagekit.operators.recommend_by_token import recommend_within_tokens
from engagekit.plans.pipeline import TARGET, DeliveryPipeline, StorePipeline, pipeline
from engagekit.session import materialize
from engagekit.sources import deliveries
from engagekit.sources.tables import CATALOGUE_COLUMNS

# Method labels of the model comparison, in leaderboard order.
METHODS = {
    "model_mean": "Model 0 - Just the average",
    "model_item": "Model 1 - added Name bias",
    "model_item_user": "Model 2 - added User bias",
    "model_genre": "Model 3 - added Genre bias",
    "model_rating": "Model 4 - added User Rating bias",
    "model_price": "Model 5 - added Price bias to Model 3",
    "model_user": "Model 6a - Reverse Bias - added User bias",
    "model_user_item": "Model 6b - Reverse Bias - added Name bias",
    "model_regularised": "Model 7 - Regularised model",
    "final_validation": "Final Model - Regularised Model on Validation Set",
}

MODEL_KEYS = {
    "model_item": ("name",),
    "model_item_user": ("name", "userid"),
    "model_genre": ("name", "userid", "genres"),
    "model_rating": ("name", "userid", "genres", "user_ratings"),
    "model_price": ("name", "userid", "genres", "price"),
    "model_user": ("userid",),
    "model_user_item": ("userid", "name"),
}


# Ingest ----------------------------------------------------------------

def ingest_catalogue_exports(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with every valid export line applied, by appid."""
    p = pipeline(spark, root)
    return deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines())


def catalogue_export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that fail validation, for quarantine."""
    return deliveries.catalogue_export_rejects(pipeline(spark, root).catalogue_lines())


def ingest_log_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows from the delivered log lines, each line once."""
    return deliveries.parse_log_deliveries(pipeline(spark, root).log_lines())


def log_delivery_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log lines that fail validation, for quarantine."""
    return deliveries.log_delivery_rejects(pipeline(spark, root).log_lines())


def dedupe_play_log(spark: SparkSession, root: str) -> DataFrame:
    """One log row per source event, from its earliest load."""
    return pipeline(spark, root).deduped_log()


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, events, loads and in-file repeats per delivered file."""
    return dedupe.delivery_audit(pipeline(spark, root).play_log())


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and changed catalogue games after applying the exports."""
    p = pipeline(spark, root)
    after = deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines())
    return deliveries.catalogue_changes(p.catalogue(), after)


# Cleaning and joining ----------------------------------------------------

def clean_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).catalogue_clean()


def clean_interactions(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).interactions()


def combine(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).combined()


def refresh_combined(spark: SparkSession, root: str) -> DataFrame:
    """The combined table rebuilt from the deduplicated log and merged catalogue."""
    from engagekit.operators import changes
    p = pipeline(spark, root)
    merged = deliveries.ingest_catalogue_exports(p.catalogue(), p.catalogue_lines())
    return changes.refresh_combined(p.combined(), p.catalogue(), merged, p.interactions())


# Split -----------------------------------------------------------------

def train_test_validation_split(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).split().select("userid", "appid", "split")


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    combined = pipeline(spark, root).combined()
    return (split.stratified_holdout(combined, TARGET, "validation")
            .select("userid", "appid", "stratum", "held_out"))


def warm_start_filter(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return (split.warm_start_filter(p.rows("test", "test_cold"), p.train())
            .select("userid", "appid", TARGET))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, hours and cold rows per split label."""
    s = pipeline(spark, root).split()
    train_users = s.where(F.col("split") == "train").select("userid").distinct() \
        .withColumn("_in_train_u", F.lit(True))
    train_items = s.where(F.col("split") == "train").select("name").distinct() \
        .withColumn("_in_train_i", F.lit(True))
    model_users = s.where(F.col("split") != "validation").select("userid").distinct() \
        .withColumn("_in_model_u", F.lit(True))
    model_items = s.where(F.col("split") != "validation").select("name").distinct() \
        .withColumn("_in_model_i", F.lit(True))
    flagged = (s.join(train_users, "userid", "left").join(train_items, "name", "left")
                .join(model_users, "userid", "left").join(model_items, "name", "left"))
    is_val = F.col("split") == "validation"
    cold_user = F.when(is_val, F.col("_in_model_u").isNull()).otherwise(F.col("_in_train_u").isNull())
    cold_item = F.when(is_val, F.col("_in_model_i").isNull()).otherwise(F.col("_in_train_i").isNull())
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), exact_hours_sum(F.col(TARGET)).alias("hours"),
        F.count_distinct("userid").alias("users"), F.count_distinct("name").alias("items"),
        F.count_if(cold_user).alias("cold_user_rows"),
        F.count_if(cold_item).alias("cold_item_rows"))


# Models ----------------------------------------------------------------

def _one_row(spark: SparkSession, rmse_df: DataFrame, method: str) -> DataFrame:
    return rmse_df.select(F.lit(method).alias("method"), F.col("rmse").cast("double"))


def _ordinal() -> Column:
    """Place of a method in the leaderboard."""
    return F.array_position(F.array(*map(F.lit, METHODS.values())), F.col("method")).cast("int")


def model_mean(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return _one_row(spark, models.score_constant(p.test(), TARGET, p.train_mean()),
                    METHODS["model_mean"])


def _keyed_model(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        p = pipeline(spark, root)
        model = p.additive(MODEL_KEYS[name])
        return _one_row(spark, models.score(model, p.test(), "null"), METHODS[name])
    run.__name__ = name
    run.__doc__ = (f"RMSE on the test rows of the mean plus effects of "
                   f"{', then '.join(MODEL_KEYS[name])}, fitted on train.")
    return run


model_item = _keyed_model("model_item")
model_item_user = _keyed_model("model_item_user")
model_genre = _keyed_model("model_genre")
model_rating = _keyed_model("model_rating")
model_price = _keyed_model("model_price")
model_user = _keyed_model("model_user")
model_user_item = _keyed_model("model_user_item")


def model_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """RMSE with an effect per single genre, to compare with one per whole genre text."""
    p = pipeline(spark, root)
    model = models.with_token_effects(p.additive(("name", "userid")), p.train(), p.test(), "genres")
    return _one_row(spark, models.score(model, p.test(), "null"), "Model 3 - added Genre token bias")


def widening_lambda_search(spark: SparkSession, root: str) -> DataFrame:
    """Penalties tried on ever wider grids, until the best lies inside one."""
    p = pipeline(spark, root)
    return tuning.widening_search(p.train(), p.test(), TARGET, p.test_curve(), materialize)


def lambda_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the regularised model for each penalty 0..70."""
    return pipeline(spark, root).test_curve()


def best_lambda(spark: SparkSession, root: str) -> DataFrame:
    return tuning.best_lambda(pipeline(spark, root).test_curve())


def model_regularised(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    lam = p.best_test_lambda()
    scored = tuning.score_regularised(p.regularised(), p.test())
    return scored.select(F.lit(METHODS["model_regularised"]).alias("method"),
                         F.lit(lam).cast("int").alias("lambda"), F.col("rmse"))


def final_validation(spark: SparkSession, root: str) -> DataFrame:
    """Penalty tuned on validation, refit on all model rows around the train mean.

    The penalty is chosen on the same validation rows that are then scored,
    as the analysis this reproduces does, so the score is optimistic.
    """
    return _final_score(pipeline(spark, root))


def _final_score(p: StorePipeline) -> DataFrame:
    lam = p.best_validation_lambda()
    scored = tuning.score_regularised(p.final_model(), p.validation())
    return scored.select(F.lit(METHODS["final_validation"]).alias("method"),
                         F.lit(lam).cast("int").alias("lambda"), F.col("rmse"))


def _test_candidates(p: StorePipeline) -> dict[str, tuple[models.AdditiveModel, str]]:
    """The models that are scored on the test rows, by method, with how they treat missing effects."""
    candidates = {METHODS["model_mean"]: (models.AdditiveModel(TARGET, [], 0.0, p.train_mean()), "null")}
    candidates |= {METHODS[name]: (p.additive(keys), "null") for name, keys in MODEL_KEYS.items()}
    return candidates | {METHODS["model_regularised"]: (p.regularised(), "zero")}


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every model's error in one ordered table; the test rows are read once for all models."""
    return _leaderboard(pipeline(spark, root))


def _leaderboard(p: StorePipeline) -> DataFrame:
    return (models.score_together(_test_candidates(p), p.test())
            .unionByName(_final_score(p).select("method", "rmse"))
            .select(_ordinal().alias("ordinal"), "method", "rmse"))


def analyse_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """The model comparison from delivered text files alone: read, clean, join, split, fit and score."""
    return _leaderboard(pipeline(spark, root, DeliveryPipeline))


def leaderboard_error_ranges(spark: SparkSession, root: str) -> DataFrame:
    """How far chance could move each model's test error, and its distance to the best one."""
    p = pipeline(spark, root)
    candidates, test = _test_candidates(p), p.test()
    scores = materialize(models.score_together(candidates, test), "test_scores")
    best = scores.where("rmse is not null").orderBy("rmse", _ordinal()).first()
    resampled = materialize(error_ranges.resampled_errors(
        models.errors_together(candidates, test, "userid", "appid"), list(candidates)), "resampled_errors")
    ranges = error_ranges.error_ranges(resampled, best["method"] if best else None)
    known = [F.when(F.col("rmse").isNotNull(), F.col(c)).alias(c) for c in ("low", "high", "behind_low", "behind_high")]
    return scores.join(ranges, "method", "left").select(_ordinal().alias("ordinal"), "method", "rmse", *known)


def best_model(spark: SparkSession, root: str) -> DataFrame:
    board = model_leaderboard(spark, root)
    return (board.where((F.col("ordinal") <= 9) & F.col("rmse").isNotNull())
            .orderBy(F.col("rmse").asc(), F.col("ordinal").asc()).limit(1))


def predict_hours(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for every validation row from the regularised train model."""
    p = pipeline(spark, root)
    return (p.regularised().transform(p.validation().select("userid", "appid", "name", TARGET),
                                      cold_start="zero")
            .select("userid", "appid", TARGET, "prediction"))


def item_effects(spark: SparkSession, root: str) -> DataFrame:
    model = pipeline(spark, root).additive(("name",))
    return model.effects[0].select("name", "rows", "effect")


def regularised_effects(spark: SparkSession, root: str) -> DataFrame:
    return _both_effects(pipeline(spark, root).regularised())


def _both_effects(model: models.AdditiveModel) -> DataFrame:
    items, users = model.effects
    return (items.select(F.lit("item").alias("kind"), F.col("name").alias("level"),
                         "rows", "effect")
            .unionByName(users.select(F.lit("user").alias("kind"),
                                      F.col("userid").cast("string").alias("level"),
                                      "rows", "effect")))


def lambda_curves(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return (p.test_curve().select(F.lit("test").alias("curve"), "lambda", "rmse")
            .unionByName(p.validation_curve()
                         .select(F.lit("validation").alias("curve"), "lambda", "rmse")))


def global_mean(spark: SparkSession, root: str) -> DataFrame:
    return pipeline(spark, root).train().agg(F.avg(TARGET).alias("mu"),
                                             F.count(F.lit(1)).alias("rows"))


def cold_start_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The cold test rows scored by the regularised model, missing effects as 0."""
    p = pipeline(spark, root)
    model = p.regularised()
    cold = p.rows("test_cold")
    pred = model.transform(cold.select("userid", "name", TARGET), cold_start="zero")
    err = F.col(TARGET) - F.col("prediction")
    return pred.agg(F.count(F.lit(1)).alias("rows"),
                    F.sqrt(F.avg(err * err)).alias("rmse"))


def recommend_unowned_items(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return rec.recommend_unowned(p.combined(), p.full_model(), k=10, materialize=materialize)


def recommend_unowned_items_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """For every genre that a user plays, the ten unowned games with the highest predicted hours."""
    p = pipeline(spark, root)
    return recommend_within_tokens(p.combined(), p.full_model(), "genres", "genre", k=10)


def similar_games(spark: SparkSession, root: str) -> DataFrame:
    """The ten games that share most players with each game."""
    played = pipeline(spark, root).combined().where(F.col(TARGET) > 0)
    return similar.similar_items(played, k=10, materialize=materialize)


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """How many held-out games that users played are on their lists of ten, by two orders of games."""
    p = pipeline(spark, root)
    known = p.model_rows()
    # One shuffle of all pairs tells apart what users have and what they want.
    played = p.validation().where(F.col(TARGET) > 0).select("userid", "name", F.lit(False).alias("owned"))
    pairs = materialize(known.select("userid", "name", F.lit(True).alias("owned")).unionAll(played)
                        .groupBy("userid", "name").agg(F.max("owned").alias("owned")), "known_pairs")
    owned = pairs.where("owned").select("userid", "name")
    wanted = materialize(pairs.where("not owned").select("userid", "name")
                         .join(owned.select("userid").distinct(), "userid", "left_semi"), "wanted_pairs")
    effects = models.fit(known, TARGET, ["name"], lam=p.best_test_lambda(), materialize=materialize).effects[0]
    orders = {"Predicted hours": effects.select("name", F.round("effect", 6).alias("score")),
              "Most users": owned.groupBy("name").agg(F.count(F.lit(1)).alias("score"))}
    first, second = (rec.list_hits(owned, wanted, scores, materialize=materialize)
                     .select(F.lit(method).alias("method"), "*") for method, scores in orders.items())
    return first.unionByName(second)


def predict_unplayed_games(spark: SparkSession, root: str) -> DataFrame:
    """How long each user would play the games they have but never played, learned from played ones."""
    p = pipeline(spark, root)
    played = p.combined().where(F.col(TARGET) > 0)
    model = tuning.fit_regularised(played, p.best_validation_lambda(), materialize=materialize)
    return rec.rank_unplayed(p.combined(), model)


# Profiling -------------------------------------------------------------

def missing_values(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return (profile.missing_values(p.catalogue(), "game_catalogue")
            .unionByName(profile.missing_values(p.play_log(), "play_log")))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return (profile.table_shape(p.catalogue(), "game_catalogue")
            .unionByName(profile.table_shape(p.play_log(), "play_log"))
            .unionByName(profile.table_shape(p.combined(), "combined")))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    cols = ["appid", "english", "required_age", "achievements", "positive_ratings",
            "negative_ratings", "average_playtime", "median_playtime", "price"]
    return profile.numeric_summary(pipeline(spark, root).catalogue(), cols)


def target_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_summary(pipeline(spark, root).combined(), TARGET)


def behaviour_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.behaviour_counts(pipeline(spark, root).deduped_log())


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    cat_cols = ["appid", "name", "developer", "publisher", "genres", "steamspy_tags"]
    return (profile.distinct_counts(p.catalogue(), "game_catalogue", cat_cols)
            .unionByName(profile.distinct_counts(p.interactions(), "clean_interactions",
                                                 ["userid", "name"])))


def key_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return profile.key_frequencies(pipeline(spark, root).catalogue(), "name")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_keys(pipeline(spark, root).catalogue(), "name")


def token_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return (profile.token_vocabulary(pipeline(spark, root).catalogue(), "genres")
            .select("token", "catalogue_rows"))


def genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    return profile.split_tokens(pipeline(spark, root).catalogue(), "genres")


def duplicate_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    p = pipeline(spark, root)
    return profile.duplicate_key_overlap(p.catalogue(), p.play_log())


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_profile(pipeline(spark, root).combined())


def headline_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.headline_counts(pipeline(spark, root).combined())


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_distinct_counts(pipeline(spark, root).combined())


def approx_target_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quantiles(pipeline(spark, root).combined(), TARGET)


def growing_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of the delivered log as of each day, merged from one record per day."""
    return growing.profile_by_day(materialize(growing.daily_records(pipeline(spark, root).play_log()), "daily_records"))


def catalogue_preview(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The n catalogue rows with the smallest appid (a top-k, planned as one)."""
    return pipeline(spark, root).catalogue().orderBy("appid").limit(n).select(*CATALOGUE_COLUMNS)


# Exploration -----------------------------------------------------------

def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return explore.user_activity(pipeline(spark, root).combined())


def value_shares(spark: SparkSession, root: str) -> DataFrame:
    return explore.value_shares(pipeline(spark, root).combined())


def tail_distribution(spark: SparkSession, root: str, threshold: float = 34.9) -> DataFrame:
    return explore.tail_distribution(pipeline(spark, root).combined(), threshold)


def tail_share(spark: SparkSession, root: str, threshold: float = 34.9) -> DataFrame:
    return explore.tail_share(pipeline(spark, root).combined(), threshold)


def item_totals(spark: SparkSession, root: str) -> DataFrame:
    return explore.item_totals(pipeline(spark, root).combined())


def group_size(spark: SparkSession, root: str) -> DataFrame:
    return explore.group_size(pipeline(spark, root).combined(), "genres")


def top_users(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_users(pipeline(spark, root).combined(), 20)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_values(pipeline(spark, root).combined(), 20)


def top_items(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_items(pipeline(spark, root).combined(), 10)


def activity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return explore.activity_histogram(pipeline(spark, root).combined())


def item_value_density(spark: SparkSession, root: str, width: float = 10.0) -> DataFrame:
    return explore.item_value_density(pipeline(spark, root).combined(), width)


def rating_value_density(spark: SparkSession, root: str, width: float = 10.0) -> DataFrame:
    return explore.rating_value_density(pipeline(spark, root).combined(), width)


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return explore.genre_counts(pipeline(spark, root).combined())


def genre_token_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Rows, users, total and mean hours per single genre token."""
    return explore.genre_token_engagement(pipeline(spark, root).combined())
