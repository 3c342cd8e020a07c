"""Nutrition: foods with nutrients by name, logged meals and exercises, and
the questions that pair them.

Pairings with a fixed row limit (exercise-by-food lists) are built from the
first rows of each side only, so they never form the full product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import contains_join
from sluice.operators.reshape import pick

FOODS_PAYLOAD = ("foods array<struct<fdcId:bigint, description:string, brandOwner:string, foodCategory:string, "
                 "foodNutrients:array<struct<nutrientName:string, value:double>>>>")
EXERCISES_PAYLOAD = ("results array<struct<id:bigint, category:struct<name:string>, "
                     "translations:array<struct<language:bigint, name:string, description:string>>, "
                     "equipment:array<struct<name:string>>, muscles:array<struct<name:string>>>>")
ENGLISH = 2


def usda_foods(raw: DataFrame) -> DataFrame:
    """Foods with protein, fat, carbohydrate and energy picked from the nutrient
    list by name (the last entry of a repeated name wins, as in a name map)."""
    f = raw.select(F.explode("payload.foods").alias("f")).select("f.*")
    n = F.col("foodNutrients")
    return f.select(F.col("description"), F.col("brandOwner").alias("brand"),
                    F.col("fdcId").cast("string").alias("fdc_id"), F.col("foodCategory").alias("category"),
                    pick(n, "nutrientName", "Energy", "value", last=True).alias("calories"),
                    pick(n, "nutrientName", "Protein", "value", last=True).alias("protein"),
                    pick(n, "nutrientName", "Total lipid (fat)", "value", last=True).alias("fat"),
                    pick(n, "nutrientName", "Carbohydrate, by difference", "value", last=True).alias("carbs"))


def exercises(raw: DataFrame, language: int = ENGLISH) -> DataFrame:
    """Exercises named by their translation in ``language`` (else the category name)."""
    e = raw.select(F.explode("payload.results").alias("e")).select("e.*")
    tr = F.get(F.filter("translations", lambda t: t["language"] == language), 0)
    return e.select(F.col("id").alias("exercise_id"), F.coalesce(tr["name"], F.col("category.name")).alias("name"),
                    F.col("category.name").alias("category"),
                    F.array_join(F.transform("equipment", lambda q: q["name"]), ", ").alias("equipment"),
                    F.coalesce(tr["description"], F.lit("")).alias("description"))


def protein_per_calorie(logs: DataFrame, top: int = 5) -> DataFrame:
    ratio = F.round(F.try_divide(F.col("protein"), F.nullif(F.col("calories"), F.lit(0.0))), 2)
    return (logs.where(F.col("calories") > 0)
            .select("food_name", "calories", "protein", ratio.alias("protein_per_calorie"))
            .orderBy(F.col("protein_per_calorie").desc_nulls_last(), "food_name").limit(top))


def _first(df: DataFrame, n: int, *order: str) -> DataFrame:
    return df.orderBy(*order).limit(n)


def exercise_food_pairs(ex: DataFrame, foods: DataFrame, category: str = "arms", food_word: str = "chicken",
                        limit: int = 10) -> DataFrame:
    """Up to ``limit`` (exercise, food) pairs of the given exercise category and foods
    containing ``food_word``; each side contributes at most ``limit`` rows."""
    e = _first(ex.where(F.lower("category") == category.lower()), limit, "name", "exercise_id")
    f = _first(foods.where(F.lower("description").contains(food_word.lower())), limit, "description", "fdc_id")
    pairs = e.select(F.col("name").alias("exercise_name"), "category", F.lit(1).alias("__k")).join(
        f.select(F.col("description").alias("usda_food"), F.lit(1).alias("__k")), "__k").drop("__k")
    return pairs.orderBy("exercise_name", "usda_food").limit(limit)


def matched_protein_foods(logs: DataFrame, foods: DataFrame, min_protein: float = 15.0, top: int = 10) -> DataFrame:
    """Logged foods whose name contains a catalogue description (case-insensitive), high in protein."""
    texts = logs.where(F.col("protein") > min_protein).select("food_name", "protein",
                                                            F.lower("food_name").alias("__t"))
    pats = foods.select(F.col("description").alias("usda_match"), F.lower("description").alias("__p")).distinct()
    hits = contains_join(texts, "__t", pats, "__p")
    return (hits.select("food_name", "usda_match", "protein")
            .orderBy(F.col("protein").desc(), "food_name", "usda_match").limit(top))


def exercises_by_equipment(ex: DataFrame, top: int = 10) -> DataFrame:
    return (ex.groupBy("equipment").agg(F.count(F.lit(1)).alias("exercise_count"))
            .orderBy(F.col("exercise_count").desc(), F.col("equipment").asc_nulls_last()).limit(top))


def food_exercise_triples(foods: DataFrame, logs: DataFrame, ex: DataFrame, equipment_word: str = "dumbbell",
                          limit: int = 10) -> DataFrame:
    """Up to ``limit`` (catalogue food, logged food, exercise) rows: logged foods
    that contain a catalogue description, paired with exercises using the given
    equipment; each side contributes at most ``limit`` rows."""
    texts = logs.select("food_name", F.lower("food_name").alias("__t"))
    pats = foods.select(F.col("description").alias("usda_food"), F.lower("description").alias("__p")).distinct()
    matches = _first(contains_join(texts, "__t", pats, "__p").select("usda_food", "food_name"), limit,
                     "usda_food", "food_name")
    e = _first(ex.where(F.lower("equipment").contains(equipment_word.lower())), limit, "name", "exercise_id")
    pairs = matches.withColumn("__k", F.lit(1)).join(
        e.select(F.col("name").alias("exercise_name"), "equipment", F.lit(1).alias("__k")), "__k").drop("__k")
    return pairs.orderBy("usda_food", "food_name", "exercise_name").limit(limit)
