"""Music: song, lyrics and weather records combined per play, with moods,
and the listening questions on them.

A record is valid when it has a numeric temperature and non-empty song,
artist, city and weather condition; the first valid record of each (song,
artist, city) is kept, then one row per (song, artist, city, ingest minute).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import preview
from sluice.operators.cleaning import classify, decode

# Mood suggested by each weather condition; other conditions are Neutral.
WEATHER_MOODS = {"Clear": "Happy", "Clouds": "Calm", "Rain": "Melancholy", "Snow": "Peaceful",
                 "Thunderstorm": "Angry", "Drizzle": "Gloomy", "Mist": "Sleepy", "Fog": "Dreary",
                 "Haze": "Dreamy"}
# Song mood from words in the lyrics, first match wins.
SONG_MOOD_RULES = (("Romantic", ("love",)), ("Sad", ("cry", "tears")), ("Energetic", ("dance", "party")),
                   ("Lonely", ("alone",)), ("Happy", ("happy", "smile")), ("Mysterious", ("night", "dark")))
# Lines of a lyrics page that are page furniture rather than lyrics.
LYRICS_NOISE = ("translation", "contributor", "read more", "lyrics", "embed", "you might also like")


def lyrics_preview(lyrics: Column) -> Column:
    """First three lyric lines without blanks, page furniture or [section] labels."""
    return preview(lyrics, 3, "Lyrics preview unavailable.", stop=LYRICS_NOISE)


def song_mood(lyrics: Column) -> Column:
    return classify(lyrics, SONG_MOOD_RULES, "Neutral", empty="Unknown")


def weather_mood(weather_main: Column) -> Column:
    return decode(weather_main, WEATHER_MOODS, default="Neutral")


def song_weather(records: DataFrame) -> DataFrame:
    """Typed plays from merged records (song_title, artist, city, weather_main,
    weather_description, temperature_F or temperature, lastfm_listeners,
    lastfm_playcount, lyrics_preview, ingested_at), deduplicated and with moods."""
    temp_text = F.coalesce(F.col("temperature_F").cast("string"), F.col("temperature").cast("string"))
    temp = temp_text.try_cast("double")

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    valid = records.where(temp.isNotNull() & present("song_title") & present("artist") & present("city")
                          & present("weather_main")).withColumn("temperature", temp)
    first = (valid.groupBy("song_title", "artist", "city")
             .agg(F.min_by(F.struct(*[c for c in valid.columns if c not in ("song_title", "artist", "city")]),
                           F.col("ingested_at")).alias("r"))
             .select("song_title", "artist", "city", "r.*"))
    per_minute = first.withColumn("ingest_minute", F.date_trunc("minute", "ingested_at")) \
        .dropDuplicates(["song_title", "artist", "city", "ingest_minute"]).drop("ingest_minute")
    return per_minute.select(
        "song_title", "artist", "city", "weather_main", "weather_description", "temperature",
        "lastfm_listeners", "lastfm_playcount", "ingested_at", "lyrics_preview",
        song_mood(F.col("lyrics_preview")).alias("song_mood"),
        weather_mood(F.col("weather_main")).alias("weather_mood"))


def most_listened(plays: DataFrame, top: int = 5) -> DataFrame:
    return (plays.select("song_title", "artist", "lastfm_listeners")
            .orderBy(F.col("lastfm_listeners").desc_nulls_last(), "song_title", "artist").limit(top))


def cold_songs(plays: DataFrame, below_f: float = 50.0) -> DataFrame:
    return plays.where(F.col("temperature") < below_f).select("song_title", "artist", "temperature")


def overcast_songs(plays: DataFrame) -> DataFrame:
    return (plays.where(F.col("weather_description").contains("overcast"))
            .select("song_title", "artist", "weather_description"))


def played_conditions(plays: DataFrame) -> DataFrame:
    """Distinct weather descriptions of plays with a known play count."""
    return plays.where(F.col("lastfm_playcount") != "N/A").select("weather_description").distinct()


def songs_by_weather(plays: DataFrame) -> DataFrame:
    return (plays.groupBy("weather_main").agg(F.count(F.lit(1)).alias("song_count"))
            .orderBy(F.col("song_count").desc(), "weather_main"))


def most_played(plays: DataFrame, top: int = 5) -> DataFrame:
    """Songs with most distinct plays (song, artist, city, temperature, weather, time)."""
    distinct = plays.select("song_title", "artist", "city", "temperature", "weather_main", "ingested_at").distinct()
    return (distinct.groupBy("song_title", "artist").agg(F.count(F.lit(1)).alias("play_count"))
            .orderBy(F.col("play_count").desc(), "song_title", "artist").limit(top))


def cold_songs_distinct(plays: DataFrame, below_f: float = 50.0) -> DataFrame:
    return (plays.where(F.col("temperature") < below_f)
            .select("song_title", "artist", "temperature", "weather_main", "city").distinct()
            .orderBy("temperature", "song_title"))


def cloudy_songs(plays: DataFrame) -> DataFrame:
    return (plays.where(F.col("weather_main") == "Clouds")
            .select("song_title", "artist", "temperature", "city").distinct()
            .orderBy(F.col("temperature").desc(), "song_title"))


def repeat_play_conditions(plays: DataFrame, min_plays: int = 2) -> DataFrame:
    """Weather conditions in which some song was played at least ``min_plays`` times."""
    return (plays.groupBy("song_title", "artist", "weather_main").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_plays).select("weather_main").distinct())


def unique_songs_by_weather(plays: DataFrame) -> DataFrame:
    """Distinct ``song - artist`` strings per weather condition."""
    return (plays.groupBy("weather_main")
            .agg(F.count_distinct(F.concat(F.col("song_title"), F.lit(" - "), F.col("artist")))
                 .alias("unique_songs_count"))
            .orderBy(F.col("unique_songs_count").desc(), "weather_main"))
