"""Ridership and environment jobs on small built tables and payloads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import spark_rows
from sluice.plans import environment, ridership


def _metro(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 21)]
    return spark.createDataFrame([(d, float(100 + 10 * i)) for i, d in enumerate(days)], "date date, ridership double")


def test_ridership_reports(spark):
    metro = _metro(spark)
    weather = spark.createDataFrame(
        [(dt.date(2024, 1, d), 1.0 * d, 5.0 + d, d - 3.0, 0 if d % 3 else 61, 0.1 * d) for d in range(1, 21)],
        "date date, mean_temp double, max_temp double, min_temp double, weather_code bigint, precipitation_sum double")
    traffic = spark.createDataFrame([(dt.date(2024, 1, d), 1000.0 - d) for d in range(1, 21)], "date date, vol double")
    low = ridership.low_ridership_weather(metro, weather).collect()
    # p10 over 100..290 step 10 = 100 + 0.1 * 19 * 10 = 119: two days qualify, before any join.
    assert [r.ridership for r in low] == [100.0, 110.0]
    by_type = {(r.month, r.day_type): r.total_ridership for r in ridership.ridership_by_day_type(metro).collect()}
    assert sum(by_type.values()) == sum(100 + 10 * i for i in range(20))
    assert set(k[1] for k in by_type) == {"Weekday", "Weekend"}
    sunny = {r.weather_type: r.day_count for r in ridership.sunny_vs_other(metro, weather, traffic).collect()}
    assert sunny == {"Sunny": 14, "Non-Sunny": 6}
    top = ridership.busiest_traffic_days(traffic, weather, 3).collect()
    assert [r.date.day for r in top] == [1, 2, 3]
    codes = {r.weather_code: r.day_count for r in ridership.ridership_by_weather(metro, weather).collect()}
    assert codes == {0: 14, 61: 6}


def test_daily_totals_merge_shards(spark):
    t = dt.datetime(2024, 1, 1, 8)
    recs = spark.createDataFrame([(t, 1.0), (t + dt.timedelta(hours=3), 2.0), (t, None),
                                  (t + dt.timedelta(days=1), 4.0)], "ts timestamp_ntz, riders double")
    shards = recs.repartition(3)
    got = sorted(spark_rows(ridership.daily_totals(shards)))
    assert got == [(dt.date(2024, 1, 1), 3.0, 3), (dt.date(2024, 1, 2), 4.0, 1)]


def _payload(spark, obj, schema):
    return spark.createDataFrame([(json.dumps(obj),)], "j string").select(
        F.from_json("j", schema).alias("payload"))


def test_environment_series_and_reports(spark):
    # Made-up hourly payloads for the test; local times of a UTC-5 zone.
    hours = [f"2025-04-01T{h:02d}:00" for h in range(6)]
    weather = environment.weather_series(_payload(spark, {
        "latitude": 38.9, "longitude": -77.0,
        "hourly": {"time": hours, "temperature_2m": [10, 11, 12, 13, 14, None],
                   "precipitation": [0, 3, 5, 0, 2.5, 1], "wind_speed_10m": [1, 2, 3, 4, 5, 6]}},
        environment.WEATHER_PAYLOAD), zone="America/New_York")
    assert weather.count() == 6
    assert weather.orderBy("timestamp").first().timestamp == dt.datetime(2025, 4, 1, 4, 0)
    air = environment.air_series(_payload(spark, {"hourly": {
        "time": hours, "pm10": [1] * 6, "pm2_5": [10, 30, 40, None, 26, 5], "carbon_monoxide": [0] * 6,
        "nitrogen_dioxide": [0] * 6, "ozone": [1, 2, 3, 4, 5, 6], "sulphur_dioxide": [0] * 6}},
        environment.AIR_PAYLOAD), zone="America/New_York")
    values = [{"value": str(v), "dateTime": f"2025-04-01T{h:02d}:00:00.000-04:00"}
              for h, v in zip(range(6), [100, 150, 120, 240, 240, 60])]
    water = environment.streamflow(_payload(spark, {"value": {"timeSeries": [{
        "sourceInfo": {"siteName": "River", "siteCode": [{"value": "0164"}],
                       "geoLocation": {"geogLocation": {"latitude": 38.9, "longitude": -77.1}}},
        "values": [{"value": values}]}]}}, environment.WATER_PAYLOAD))
    # The water readings carry -04:00 while the weather hours are New York local
    # time (-04:00 in April), so the hours line up.
    rain = environment.rain_and_flow(weather, water).orderBy("timestamp").collect()
    assert [r.previous_streamflow for r in rain] == [None, 100.0, 150.0, 120.0, 240.0, 240.0]
    jumps = environment.flow_jumps(water, 2).collect()
    assert [round(r.percent_change, 6) for r in jumps] == [100.0, 50.0]
    hours_top = environment.worst_air_hours(air, 2).collect()
    assert [r.avg_pm2_5 for r in hours_top] == [40.0, 30.0]
    wet = environment.wet_polluted_hours(weather, air, water).collect()
    assert sorted(r.pm2_5 for r in wet) == [26.0, 30.0, 40.0]
    assert environment.worst_air_days(air, weather).count() == 1


def test_markets_normalisers_and_reports(spark):
    from sluice.plans import markets

    at = dt.datetime(2025, 5, 2, 12, tzinfo=dt.timezone.utc)
    # Made-up market payloads for the test.
    day_ms = int(dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    stocks_raw = spark.createDataFrame(
        [(json.dumps({"ticker": t, "results": [{"t": day_ms, "o": o, "h": o + 5, "l": o - 5, "c": c, "v": 1000}]}),)
         for t, o, c in [("AAPL", 100, 110), ("JPM", 50, 45), ("ZZZ", 10, 10)]] + [(json.dumps({"ticker": "X"}),)],
        "j string").select(F.from_json("j", markets.STOCK_PAYLOAD).alias("payload"))
    stocks = markets.stocks_daily(stocks_raw, at)
    assert sorted((r.ticker, r.category, r.daily_range) for r in stocks.collect()) == [
        ("AAPL", "Technology", 10.0), ("JPM", "Finance", 10.0), ("ZZZ", "Other", 10.0)]
    news_raw = spark.createDataFrame([(json.dumps([
        {"company": "Apple", "ticker": "AAPL", "title": "a", "source": "s1", "publishedAt": "2025-05-01T09:00:00Z", "url": "u"},
        {"company": "Apple", "ticker": "AAPL", "title": "b", "source": "s1", "publishedAt": "2025-05-01T10:00:00Z", "url": "u"},
        {"company": "JPMorgan", "ticker": "JPM", "title": "c", "source": "s2", "publishedAt": "2025-05-01T11:00:00Z", "url": "u"},
        {"company": None, "ticker": "JPM", "title": "d", "source": "s2", "publishedAt": "bad", "url": "u"}]),)],
        "j string").select(F.from_json("j", markets.NEWS_PAYLOAD).alias("payload"))
    news = markets.company_news(news_raw, at)
    assert news.count() == 3
    cov = markets.coverage_vs_volatility(news, stocks, dt.date(2025, 5, 2)).collect()
    assert [(r.company, r.article_count, r.percent_change) for r in cov] == [("Apple", 2, 10.0), ("JPMorgan", 1, -10.0)]
    mism = {r.category: r.rank_mismatch for r in markets.rank_mismatch(news, stocks, dt.date(2025, 5, 2)).collect()}
    # Ranks are taken on each side before the join: "Other" ranks second by performance.
    assert mism == {"Technology": 0, "Finance": 1}
    trends_raw = spark.createDataFrame([(json.dumps({"trends": [
        {"position": "1", "query": "iphone", "categories": [" Technology "], "start_date": "2025-05-02T08:00:00Z",
         "time_active_minutes": "30"},
        {"position": "2", "query": "banks", "categories": None, "start_date": "2025-05-02T09:00:00Z",
         "time_active_minutes": "10"}]}),)], "j string").select(F.from_json("j", markets.TRENDS_PAYLOAD).alias("payload"))
    trends = markets.google_trends(trends_raw, at)
    assert markets.shortest_trend(trends, dt.date(2025, 5, 2)).collect()[0].query == "banks"
    links = markets.trends_to_stocks(trends, stocks, dt.date(2025, 5, 2)).collect()
    assert [(r.query, r.ticker) for r in links] == [("iphone", "AAPL")]
    assert {r.category: r.source for r in markets.top_source_by_category(news).collect()} == \
        {"Technology": "s1", "Finance": "s2"}


def test_climate_growth_example_and_view(spark):
    from sluice.plans import climate

    gdp = spark.createDataFrame([("US", 2021, 541988586206.897, "NY.GDP"), ("US", 2022, None, "NY.GDP"),
                                 ("US", 2023, 561940310344.828, "NY.GDP"), ("US", 2024, 603639413793.103, "NY.GDP"),
                                 ("FR", 2024, 100.0, "NY.GDP")],
                                "country string, year bigint, value double, indicator string")
    growth = {r.year: r.gdp_growth_rate for r in climate.gdp_table(gdp).where("country = 'US'").collect()}
    assert growth == {2021: None, 2022: None, 2023: 3.68, 2024: 7.42}
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    weather = climate.weather_table(spark.createDataFrame(
        [("Paris", t, 10.0, 80), ("Austin", t, 25.0, 81), ("Nowhere", t, None, None)],
        "city string, timestamp timestamp, temperature double, humidity bigint"))
    assert [(r.temperature_category, r.high_humidity_flag) for r in weather.orderBy("city").collect()] == \
        [("Hot", 1), (None, 0), ("Moderate", 0)]
    air = climate.air_quality_table(spark.createDataFrame(
        [("Paris", t, 50), ("Paris", t - dt.timedelta(hours=1), 300), ("Austin", t, 51)],
        "city string, timestamp timestamp, aqi bigint"))
    mapping = spark.createDataFrame([("Paris", "FR"), ("Austin", "US")], "city string, country_code string")
    view = climate.climate_view(weather, mapping, air, climate.gdp_table(gdp))
    rows = {r.city: r for r in view.collect()}
    assert rows["Paris"].aqi == 50 and rows["Paris"].aqi_category == "Good"
    assert rows["Austin"].gdp_growth_rate == 7.42 and rows["Austin"].aqi_category == "Moderate"
    assert view.count() == 3
    classes = {r.country: r.classification for r in climate.growth_class(view).collect()}
    assert classes == {"US": "Unsustainable Growth"}


def test_news_normaliser_and_reports(spark):
    from sluice.plans import news

    # Made-up provider envelopes for the test.
    docs = {
        "newsdata": {"results": [{"title": "Great WIN! http://x.y/z", "description": "good", "pubDate": "2025-05-01 10:00:00"}]},
        "gnews": {"articles": [{"title": "Awful loss", "description": None, "publishedAt": "2025-05-02T08:00:00Z"},
                               {"title": "Bad, bad day", "description": "poor", "publishedAt": "2025-05-02T09:00:00Z"}]},
        "mediastack": {"data": []},
    }
    env = {p: spark.createDataFrame([(json.dumps(d),)], "j string")
           .select(F.from_json("j", news.envelope_schema(p)).alias("payload")) for p, d in docs.items()}
    arts = news.news_articles(env)
    rows = {r.title: r for r in arts.collect()}
    assert set(rows) == {"great win", "awful loss", "bad bad day"}
    assert rows["great win"].source == "newsdata" and rows["great win"].title_sentiment == 0.8
    assert rows["bad bad day"].title_sentiment == -0.7 and rows["awful loss"].description == ""
    top = news.positive_sources(arts).collect()
    assert [r.source for r in top] == ["newsdata", "gnews"]
    neg = news.negative_headlines(arts, dt.datetime(2025, 5, 3, tzinfo=dt.timezone.utc)).collect()
    assert [r.title for r in neg] == ["awful loss", "bad bad day"]
    assert news.daily_articles(arts).count() == 2


def test_incidents(spark):
    from sluice.plans import incidents

    def payload(obj, schema):
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(F.from_json("j", schema).alias("payload"))

    # Made-up incident feeds for the test.
    dc = payload({"features": [{"properties": {"DATETIME": "2021-03-06 22:10:00", "TYPE": "Multiple Gunshots",
                                               "SOURCE": "WashingtonDC", "LATITUDE": "38.9", "LONGITUDE": ""}},
                               {"properties": {"DATETIME": None, "TYPE": None, "SOURCE": None}}]}, incidents.DC_PAYLOAD)
    nyc = payload([{"cmplnt_num": "7", "cmplnt_fr_dt": "2021-03-08T00:00:00.000", "cmplnt_fr_tm": "13:05:00",
                    "pd_desc": "ASSAULT", "boro_nm": "BRONX", "latitude": "40.8", "longitude": "-73.9"}],
                  incidents.NYC_PAYLOAD)
    cdc = payload([{"period": "2021", "intent": "Homicide", "name": "Texas"},
                   {"period": "2021", "intent": "Suicide", "name": "Ohio"}], incidents.CDC_PAYLOAD)
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = incidents.incidents(dc, nyc, cdc, at)
    again = incidents.incidents(dc, nyc, cdc, at)
    assert sorted(r.incident_id for r in rows.collect()) == sorted(r.incident_id for r in again.collect())
    got = {r.incident_id[:3]: r for r in rows.collect() if r.description}
    assert got["nyc"].incident_id == "nyc_7" and got["nyc"].incident_time == "13:05:00"
    assert got["dc_"].longitude is None and got["dc_"].incident_date == dt.date(2021, 3, 6)
    assert [r.description for r in rows.collect() if r.city == "Washington DC" and r.description is None] == [None]
    ratio = incidents.city_to_national(rows).collect()
    assert [(r.year, r.city_total, r.national_total, r.contribution_ratio) for r in ratio] == [(2021, 2, 2, 1.0)]
    assert {(r.city, r.day_type): r.total for r in incidents.weekend_incidents(rows).collect()
            if r.city == "Washington DC"} == {("Washington DC", "Weekend"): 1, ("Washington DC", "Weekday"): 1}


def test_emissions_match_the_pairwise_join(spark):
    from sluice.plans import emissions

    weather = spark.createDataFrame(
        [("TX", 30.0, "Clear"), ("tx", 20.0, "Clouds"), ("TX", None, "Clear"), ("CA", 15.0, "Rain")],
        "state string, temp_celsius double, weather_main string")
    carbon = spark.createDataFrame(
        [("tx", 10.0, 400.0), ("TX", 10.0, 600.0), ("ca", 0.0, 100.0), ("ny", 5.0, 50.0)],
        "state string, electricity_value_mwh double, carbon_kg double")
    # Brute force: the pairwise join on the lower-cased state.
    w, c = weather.collect(), carbon.collect()
    pairs = [(x, y) for x in w for y in c if x.state.lower() == y.state.lower()]
    got = {r.state.lower(): r for r in emissions.clear_sky_emissions(weather, carbon).collect()}
    for key in ("tx", "ca"):
        ps = [(x, y) for x, y in pairs if x.state.lower() == key]
        clear = [y.carbon_kg for x, y in ps if x.weather_main == "Clear"]
        assert got[key].clear_days == len(clear)
        assert abs(got[key].avg_emission_all_days - sum(y.carbon_kg for _, y in ps) / len(ps)) < 1e-9
        assert (got[key].avg_emission_clear_days is None) == (not clear)
    temp = {r.state.lower(): r for r in emissions.temperature_vs_intensity(weather, carbon).collect()}
    tx = [(x, y) for x, y in pairs if x.state.lower() == "tx"]
    temps = [x.temp_celsius for x, _ in tx if x.temp_celsius is not None]
    assert abs(temp["tx"].avg_temp - sum(temps) / len(temps)) < 1e-9
    assert abs(temp["tx"].kg_per_mwh - sum(y.carbon_kg / y.electricity_value_mwh for _, y in tx) / len(tx)) < 1e-9
    assert temp["ca"].kg_per_mwh is None
    dev = {r.state: r.deviation for r in emissions.intensity_deviation(carbon).collect()}
    assert dev["ny"] == round(10.0 - (40 + 60 + 10) / 3, 2)
    fuel = spark.createDataFrame([("TX", 2023, "COAL", 10.0), ("TX", 2023, "NG", 30.0), ("CA", 2023, "NG", 5.0)],
                                 "state string, year bigint, fuel_type string, co2_thousand_mt double")
    share = emissions.coal_share(emissions.emission_summary(fuel)).collect()
    assert [(r.state, r.coal_percent) for r in share] == [("TX", 25.0), ("CA", 0.0)]


def test_music_plays_and_moods(spark):
    from sluice.plans import music

    t = dt.datetime(2025, 5, 19, 3, 31, 5, tzinfo=dt.timezone.utc)
    # Made-up listening records for the test.
    rows = [
        ("Song A", "Ann", "Miami", "Clouds", "overcast clouds", "48.5", None, 100, "N/A", "I love you\n[Chorus]\nYou might also like", t),
        ("Song A", "Ann", "Miami", "Clouds", "overcast clouds", "48.5", None, 100, "N/A", "dup", t + dt.timedelta(seconds=20)),
        ("Song B", "Bo", "Austin", "Clear", "clear sky", None, "80", 50, "12", None, t),
        ("Song C", "Cy", "Austin", "Rain", "rain", "cold", None, 10, "3", "tears", t),
        ("", "Dee", "Austin", "Rain", "rain", "60", None, 10, "3", "x", t),
    ]
    df = spark.createDataFrame(rows, "song_title string, artist string, city string, weather_main string, "
                                     "weather_description string, temperature_F string, temperature string, "
                                     "lastfm_listeners bigint, lastfm_playcount string, lyrics_preview string, "
                                     "ingested_at timestamp")
    plays = {r.song_title: r for r in music.song_weather(df).collect()}
    assert set(plays) == {"Song A", "Song B"}
    assert (plays["Song A"].song_mood, plays["Song A"].weather_mood, plays["Song A"].lyrics_preview) == \
        ("Romantic", "Calm", "I love you\n[Chorus]\nYou might also like")
    assert (plays["Song B"].song_mood, plays["Song B"].weather_mood, plays["Song B"].temperature) == \
        ("Unknown", "Happy", 80.0)
    lyrics = spark.createDataFrame([("Song Lyrics\n[Verse 1]\n  one \n\ntwo\n3 Contributors\nthree\nfour",), (None,)], "l string")
    assert [r[0] for r in lyrics.select(music.lyrics_preview(F.col("l"))).collect()] == \
        ["one\ntwo\nthree", "Lyrics preview unavailable."]
    p = music.song_weather(df)
    assert [r.song_title for r in music.cold_songs(p).collect()] == ["Song A"]
    assert [r.weather_description for r in music.played_conditions(p).collect()] == ["clear sky"]
    assert {r.weather_main: r.unique_songs_count for r in music.unique_songs_by_weather(p).collect()} == \
        {"Clouds": 1, "Clear": 1}


def test_jobs_conform_and_reports(spark):
    from sluice.plans import jobs

    def payload(board, items):
        return spark.createDataFrame([(json.dumps(items),)], "j string").select(
            F.from_json("j", jobs.BOARD_PAYLOADS[board]).alias("payload"))

    # Made-up job board payloads for the test.
    boards = {
        "adzuna": payload("adzuna", [{"title": "Data Eng", "created": "2025-05-02T10:00:00Z",
                                      "category": {"label": "IT Jobs"}, "contract_time": "full_time",
                                      "company": {"display_name": "Acme"}, "salary_min": 50000, "salary_max": 70000},
                                     {"title": "Analyst", "created": "2025-05-03T10:00:00Z",
                                      "category": {"label": "IT Jobs"}, "contract_time": "full_time",
                                      "company": {"display_name": "Acme"}, "salary_min": 40000}]),
        "jooble": payload("jooble", [{"title": "Dev", "updated": "2025-04-20T00:00:00", "type": "Full-time",
                                      "company": "Beta", "salary": "$60000 - $80000"}]),
        "muse": payload("muse", [{"name": "PM", "publication_date": "2025-05-01T00:00:00Z",
                                  "categories": [{"name": "Product"}], "company": {"name": "Gamma"},
                                  "refs": {"landing_page": "https://jobs.example.invalid/1"}}]),
    }
    postings = jobs.job_postings(boards)
    rows = {r.job_title: r for r in postings.collect()}
    assert rows["Data Eng"].salary == "$50000.0 - $70000.0" and rows["Analyst"].salary == "$40000.0"
    assert rows["PM"].job_category == "Product" and rows["PM"].job_url.endswith("/1") and rows["PM"].salary is None
    monthly = {(r.company_name, r.month): r.avg_salary for r in jobs.monthly_postings(postings).collect()}
    assert monthly[("Acme", "2025-05")] == 60000.0 and monthly[("Beta", "2025-04")] == 70000.0
    hirers = jobs.top_hirers(postings, dt.date(2025, 5, 20)).collect()
    assert sorted((r.job_category, r.company_name, r.total_postings) for r in hirers) == \
        [("IT Jobs", "Acme", 2), ("Product", "Gamma", 1)]
    dist = {(r.job_category, r.job_type): (r.min_salary, r.max_salary) for r in jobs.salary_distribution(postings).collect()}
    assert dist == {("IT Jobs", "full_time"): (40000.0, 50000.0), ("Full-time", "Full-time"): (60000.0, 60000.0)}
    assert [r.company_name for r in jobs.weekly_companies(postings, dt.date(2025, 5, 4)).collect()] == ["Acme", "Gamma"]


def test_movies(spark):
    from sluice.plans import movies

    genres = {28: "Action", 18: "Drama", 35: "Comedy"}
    # Made-up movie payloads for the test.
    items = [{"tmdb_id": 1, "title": "A", "release_date": "2025-01-10", "genre_ids": [18, 999, 28],
              "imdbRating": "7.5", "BoxOffice": "$1,234,567", "Awards": "N/A",
              "Ratings": [{"Source": "Internet Movie Database", "Value": "7.5/10"},
                          {"Source": "Rotten Tomatoes", "Value": "88%"}],
              "watchmode_sources": [{"id": 1, "name": "S1"}, {"id": 2, "name": "S2"}], "has_streaming": True},
             {"tmdb_id": 2, "title": "B", "release_date": "1985-05-01", "genre_ids": None, "imdbRating": "N/A",
              "BoxOffice": "N/A", "Awards": None}]
    raw = spark.createDataFrame([(json.dumps(items),)], "j string").select(
        F.from_json("j", movies.MOVIE_PAYLOAD).alias("payload"))
    now = movies.movies(raw, genres)
    rows = {r.title: r for r in now.collect()}
    assert rows["A"].genres == ["Drama", "Action"] and rows["A"].rotten_tomatoes_rating == "88%"
    assert rows["A"].metacritic_rating == "" and rows["B"].imdb_rating is None and rows["B"].genres == []
    assert [r.box_office_value for r in movies.box_office_vs_rating(now).collect()] == [1234567.0]
    assert movies.streaming_breadth(now, dt.date(2025, 6, 1)).collect()[0].avg_platforms == 2.0
    top = movies.movies(raw, genres, now_playing=False)
    assert [(r.decade, r.avg_imdb_rating) for r in movies.rating_by_decade(top).collect()] == [("2020s", 7.5)]
    assert {r.genre: r.award_winning_movie_count for r in movies.award_genres(top).collect()} == {"Drama": 1, "Action": 1}


def test_culture_combinations_equal_the_year_joins(spark):
    import itertools

    from sluice.plans import culture

    books = spark.createDataFrame([("b1", "Ann", 1999), ("b2", "Ann", 1999), ("b3", None, 1999), ("b4", "Bo", 2000),
                                   ("b5", "Cy", 1999)], "title string, author_name string, first_publish_year bigint")
    art = spark.createDataFrame([("Dee", "1999", "Oil"), ("Dee", "c. 1999", "Ink"), ("Eve", "1999", "Oil"),
                                 ("ann", "2001", "Ink"), ("Eve", "1999", "Ink")],
                                "artist_name string, object_date string, medium string")
    music = spark.createDataFrame([("Fay", dt.date(1999, 3, 1)), ("Bo", dt.date(2000, 1, 1))],
                                  "artist string, release_date date")
    got = culture.creator_combinations(books, art, music, 1999, top=3).collect()
    # Brute force: the year-keyed left joins, then counts per name combination.
    bs = [r.author_name or "N/A" for r in books.collect() if r.first_publish_year == 1999] or ["N/A"]
    as_ = [r.artist_name or "N/A" for r in art.collect() if r.object_date.isdigit() and int(r.object_date) == 1999] or ["N/A"]
    ms = [r.artist or "N/A" for r in music.collect() if r.release_date.year == 1999] or ["N/A"]
    counts = {}
    for combo in itertools.product(bs, as_, ms):
        counts[combo] = counts.get(combo, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [((r.author, r.visual_artist, r.music_artist), r.works_released) for r in got] == want
    none_music = culture.creator_combinations(books, art, music, 2001).collect()
    assert [(r.author, r.visual_artist, r.music_artist, r.works_released) for r in none_music] == [("N/A", "ann", "N/A", 1)]
    assert [(r.year, r.medium) for r in culture.top_medium_by_year(art).collect()] == [(1999, "Oil"), (2001, "Ink")]
    names = {(r.name, r.cross_medium) for r in culture.cross_medium_names(books, art, music).collect()}
    assert names == {("Ann", "Author & Visual Artist"), ("Bo", "Author & Musician")}
    assert culture.peak_output_year(books, art, music).collect()[0].year == 1999
    busy = {r.book_title: (r.artwork_count, r.music_count) for r in culture.books_in_busy_years(books, art, music).collect()}
    assert busy["b1"] == (3, 1) and busy["b4"] == (0, 1)


def test_business(spark):
    from sluice.plans import business

    def payload(obj, schema):
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(F.from_json("j", schema).alias("payload"))

    # Made-up local payloads for the test.
    ev = business.ticketed_events(payload({"_embedded": {"events": [
        {"name": "Show", "postalCode": "00000", "dates": {"start": {"dateTime": "2025-05-01T20:00:00Z"}},
         "_embedded": {"venues": [{"postalCode": "20001"}]}},
        {"name": "Game", "_embedded": {"venues": [{"postalCode": "20001"}]}},
        {"name": "Talk", "postalCode": "20002"}]}}, business.EVENTS_PAYLOAD))
    assert sorted(r.postalCode for r in ev.collect()) == ["20001", "20001", "20002"]
    biz = business.businesses(payload({"businesses": [
        {"name": f"B{i}", "rating": 3.0 + i % 3, "review_count": 10 * i, "categories": [{"title": "Cafe"}, {"title": "Bakery"}],
         "location": {"display_address": ["1 Main St", "Washington"], "zip_code": "20001"},
         "coordinates": {"latitude": 38.90 + i * 0.01, "longitude": -77.03}} for i in range(6)]},
        business.BUSINESS_PAYLOAD))
    assert biz.first().categories == "Cafe,Bakery" and biz.first().price == "" and biz.first().is_closed is False
    hot = {r.zip: (r.event_count, r.true_event_count) for r in business.event_hotspots(ev, biz).collect()}
    assert hot == {"20001": (12, 2), "20002": (1, 1)}
    ratings = {r.category: r.num_businesses for r in business.category_ratings(biz).collect()}
    assert ratings == {"Cafe": 6, "Bakery": 6}
    wx = business.forecasts(payload({"city": {"name": "DC", "country": "US", "coord": {"lat": 38.95, "lon": -77.0}},
                                     "list": [{"dt_txt": "2025-05-01 12:00:00", "main": {"temp": 20.0},
                                               "weather": [{"main": "Clear"}]}]}, business.FORECAST_PAYLOAD))
    rev = {(r.business_category, r.temperature): r.num_businesses
           for r in business.category_reviews_weather(biz, wx).collect()}
    assert rev == {("Cafe", 20.0): 6, ("Bakery", 20.0): 6}


def test_finance(spark):
    from sluice.plans import finance

    def payload(obj, schema):
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(F.from_json("j", schema).alias("payload"))

    # Made-up price payloads for the test.
    stocks = finance.stock_prices(payload([
        {"Date": "2025-01-02", "Open": "100", "High": "101", "Low": "99", "Close": "100.5", "Volume": "10"},
        {"Date": "2025-01-03", "Open": "100.5", "High": "102", "Low": "100", "Close": "101.25", "Volume": "."},
        {"Date": "2025-02-03", "Open": "x", "High": "1", "Low": "1", "Close": "90", "Volume": "1"},
        {"Date": "bad"}], finance.STOCK_PAYLOAD), "AAPL")
    assert stocks.count() == 3
    ms = lambda d: int(dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc).timestamp() * 1000)
    crypto = finance.crypto_prices(payload([{"timestamp": ms(5), "price_usd": "100000"},
                                            {"crypto_id": "bitcoin", "timestamp": ms(20), "price_usd": "90000"}],
                                           finance.CRYPTO_PAYLOAD))
    cpi = finance.macro_indicators(payload({"observations": [{"date": "2025-01-01", "value": "315.6"},
                                                             {"date": "2025-02-01", "value": "."},
                                                             {"date": "2023-01-01", "value": "300"}]},
                                           finance.CPI_PAYLOAD), "CPIAUCSL", dt.date(2025, 5, 1))
    assert [r.value for r in cpi.collect()] == [315.6]
    assert [(r.date.day, r.cpi_value) for r in finance.stock_vs_cpi(stocks, cpi, "AAPL").collect()] == [(2, 315.6), (3, 315.6)]
    assert [r.daily_change for r in finance.daily_change(stocks, "AAPL").collect()] == [0.5, 0.75, None]
    assert finance.highest_close(stocks, "AAPL").collect()[0].close == 101.25
    monthly = finance.monthly_stock_vs_crypto(stocks, crypto, "AAPL", "bitcoin").collect()
    assert [(r.month, r.avg_stock_close, r.avg_crypto_price) for r in monthly] == [(1, 100.88, 95000.0)]
    assert finance.crypto_vs_cpi(crypto, cpi, "bitcoin").count() == 2


def test_disasters_weather_and_address(spark):
    from sluice.plans import disasters

    t = dt.datetime(2025, 3, 1, 10, 20)
    events = spark.createDataFrame([(40.01, -75.01, t, "Flood"), (10.0, 10.0, t, None)],
                                   "lat double, lon double, timestamp timestamp, type string")
    hours = [(40.1, -75.1, t.replace(minute=0) + dt.timedelta(hours=h), 10.0 + h, 10.0, 0.0, 5.0 + h, 9.0 + h, 50.0, 1)
             for h in range(-2, 3)]
    hourly = spark.createDataFrame(hours, "latitude double, longitude double, time timestamp, temperature_2m double, "
                                          "apparent_temperature double, precipitation double, wind_speed_10m double, "
                                          "wind_gusts_10m double, cloud_cover double, weather_code int")
    places = spark.createDataFrame([(40.0, -75.0, "Philadelphia"), (41.0, -75.0, "Far")],
                                   "place_latitude double, place_longitude double, address string")
    out = {r.type: r for r in disasters.disaster_events(events, hourly, places).collect()}
    assert out["Flood"].address == "Philadelphia" and out["Flood"].temperature_2m == 10.0
    assert out["UNKNOWN"].address is None and out["UNKNOWN"].temperature_2m is None
    assert disasters.disaster_weather(disasters.disaster_events(events, hourly, places)).collect()[0].event_count == 2


def test_games(spark):
    from sluice.plans import games

    def payload(obj, schema):
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(F.from_json("j", schema).alias("payload"))

    # Made-up catalogue payloads for the test.
    deals = games.game_deals(payload([
        {"title": "A", "normalPrice": "19.99", "salePrice": "4.99", "savings": "75.037519", "steamRatingPercent": "90",
         "storeID": "1", "dealID": "x1"},
        {"title": "B", "normalPrice": "9.99", "salePrice": "9.99", "savings": "0", "steamRatingPercent": "0",
         "storeID": "1", "dealID": "x2"},
        {"title": "C", "savings": "50", "steamRatingPercent": "n/a", "storeID": "2"}], games.DEALS_PAYLOAD))
    best = games.best_value_deals(deals).collect()
    assert [(r.title, r.value_score) for r in best] == [("A", 67.54), ("C", 25.0), ("B", 0.0)]
    assert best[0].deal_url.endswith("dealID=x1")
    cards = games.mtg_cards(payload({"cards": [{"name": "c1", "power": "2", "toughness": "3", "rarity": "Common"},
                                               {"name": "c2", "power": "*", "toughness": "1", "rarity": "Common"},
                                               {"name": "c3", "power": "4", "toughness": "5", "rarity": "Rare"}]},
                                    games.CARDS_PAYLOAD))
    s = games.card_strength(cards).collect()[0]
    assert (s.avg_power, s.avg_toughness) == (3.0, 4.0)
    chars = games.disney_characters(payload({"data": [{"name": "X", "tvShows": ["t"], "videoGames": ["g"]},
                                                      {"name": "Y", "tvShows": ["t"], "videoGames": []}]},
                                            games.CHARACTERS_PAYLOAD))
    assert [r.name for r in games.tv_and_game_characters(chars).collect()] == ["X"]


def test_nutrition(spark):
    from sluice.plans import nutrition

    def payload(obj, schema):
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(F.from_json("j", schema).alias("payload"))

    # Made-up nutrition payloads for the test.
    foods = nutrition.usda_foods(payload({"foods": [
        {"fdcId": 1, "description": "Chicken breast", "foodNutrients": [
            {"nutrientName": "Protein", "value": 31.0}, {"nutrientName": "Energy", "value": 165.0},
            {"nutrientName": "Energy", "value": 690.0}]},
        {"fdcId": 2, "description": "Banana", "foodNutrients": [{"nutrientName": "Energy", "value": 89.0}]}]},
        nutrition.FOODS_PAYLOAD))
    rows = {r.description: r for r in foods.collect()}
    assert rows["Chicken breast"].calories == 690.0 and rows["Banana"].protein is None
    ex = nutrition.exercises(payload({"results": [
        {"id": 1, "category": {"name": "Arms"}, "translations": [{"language": 1, "name": "Bizeps"},
                                                               {"language": 2, "name": "Curl"}],
         "equipment": [{"name": "Dumbbell"}]},
        {"id": 2, "category": {"name": "Legs"}, "translations": [], "equipment": []}]}, nutrition.EXERCISES_PAYLOAD))
    assert sorted(r.name for r in ex.collect()) == ["Curl", "Legs"]
    logs = spark.createDataFrame([("Grilled chicken breast", 200.0, 35.0), ("banana split", 300.0, 5.0),
                                  ("water", 0.0, 0.0)], "food_name string, calories double, protein double")
    assert [r.food_name for r in nutrition.matched_protein_foods(logs, foods).collect()] == ["Grilled chicken breast"]
    assert [(r.exercise_name, r.usda_food) for r in nutrition.exercise_food_pairs(ex, foods).collect()] == \
        [("Curl", "Chicken breast")]
    triples = nutrition.food_exercise_triples(foods, logs, ex).collect()
    assert [(r.usda_food, r.food_name, r.exercise_name) for r in triples] == \
        [("Banana", "banana split", "Curl"), ("Chicken breast", "Grilled chicken breast", "Curl")]
    assert nutrition.protein_per_calorie(logs).collect()[0].protein_per_calorie == 0.18


def test_labour_panel(spark):
    from sluice.plans import labour

    def payload(series):
        obj = {"Results": {"series": [{"seriesID": sid, "data": [{"year": "2024", "period": p, "periodName": n, "value": v}
                                                                  for p, n, v in rows]} for sid, rows in series]}}
        return spark.createDataFrame([(json.dumps(obj),)], "j string").select(
            F.from_json("j", labour.SERIES_PAYLOAD).alias("payload"))

    # Made-up statistics payloads for the test.
    cpi = labour.labour_series(payload([("CUUR0000SA0", [("M01", "January", "310.1"), ("M02", "February", "311.0")])]))
    emp = labour.labour_series(payload([("CES3000000001", [("M01", "January", "2700")]),
                                        ("CES3000000006", [("M01", "January", "100")]),
                                        ("CES9", [("M01", "January", "5")])]), labour.EMPLOYMENT_SERIES)
    unemp = labour.labour_series(payload([("LASST240000000000003", [("M01", "January", "3.1")]),
                                          ("LASST240000000000004", [("M01", "January", "3300000")])]),
                                 labour.UNEMPLOYMENT_SERIES)
    panel = labour.macro_panel(cpi, emp, unemp).collect()
    assert [(r.industry, r.unemployment_rate) for r in panel] == [
        ("Manufacturing Employment", 3.1), ("Total Nonfarm Employment", 3.1), ("Unknown", 3.1)]


def test_soccer(spark):
    from sluice.plans import soccer

    def team(i, wins, gf, ga, late, lineups):
        return {"response": {"league": {"name": "Premier League", "season": 2023}, "team": {"id": i, "name": f"T{i}"},
                             "fixtures": {"played": {"total": 38}, "wins": {"total": wins}},
                             "goals": {"for": {"total": {"total": gf}, "minute": {"76-90": {"total": late}, "": {"total": 1}}},
                                       "against": {"total": {"total": ga}}},
                             "clean_sheet": {"total": 10}, "lineups": lineups}}

    # Made-up season statistics for the test.
    docs = [team(1, 28, 90, 30, 18, [{"formation": "4-3-3", "played": 30}, {"formation": "4-4-2", "played": 8}]),
            team(2, 20, 70, 40, 7, [{"formation": "4-4-2", "played": 9}]),
            team(3, 12, 50, 55, 10, [{"formation": "3-5-2", "played": 20}]),
            team(4, 5, 30, 80, 3, [])]
    raw = spark.createDataFrame([(json.dumps(d),) for d in docs], "j string").select(
        F.from_json("j", soccer.TEAM_STATS_PAYLOAD).alias("payload"))
    stats = soccer.team_stats(raw)
    segs = {s.segment for s in stats.first().goals["for"].minute_stats}
    assert segs == {"76-90", "unknown_time"}
    assert [r.team_name for r in soccer.top_teams(stats, 2023, "Premier League", 2).collect()] == ["T1", "T2"]
    q = {r.win_quartile: r.avg_perc_goals_in_last_15_min for r in soccer.late_goals_by_quartile(stats, 2023, "Premier League").collect()}
    assert q == {1: 20.0, 4: 10.0}
    forms = {r.team_name: r.most_played_formation for r in soccer.main_formation(stats, 2023, "Premier League").collect()}
    assert forms == {"T1": "4-3-3", "T3": "3-5-2"}
    res = spark.createDataFrame(json.loads(json.dumps([
        (1, "FINISHED", "Premier League", dt.date(2023, 8, 11), "T1", "T1", 2, 0),
        (2, "FINISHED", "Premier League", dt.date(2023, 8, 11), "T1", "T2", 3, 1)], default=str)),
        "match_id bigint, status string, competition string, season_start string, home_team string, "
        "away_team string, home_goals bigint, away_goals bigint").withColumn("season_start", F.to_date("season_start"))
    out = soccer.attack_vs_defence(stats, res, 2023, "Premier League", "2023-08-01", "2024-07-31").collect()[0]
    # p75 of goals for (30, 50, 70, 90) is 75 -> T1 attacks; p25 of goals against is 37.5 -> T1 defends.
    assert (out.num_matches_considered, out.avg_total_goals_in_match) == (1, 2.0)


def test_match_odds_reshape(spark):
    from sluice.plans import soccer

    # Made-up odds payload for the test.
    doc = {"data": [{"eventID": "e1", "players": {"P1": {"playerID": "P1", "name": "Ann"}},
                     "results": {"game": {"home": {"points": 2}, "away": {"points": 1}, "P1": {"goals": 1, "duels": 5}}},
                     "odds": {"m1": {"oddID": "o1", "marketName": "Winner",
                                     "byBookmaker": {"bk": {"odds": "+120", "available": True}}}}}]}
    raw = spark.createDataFrame([(json.dumps(doc),)], "j string").select(
        F.from_json("j", soccer.ODDS_PAYLOAD).alias("payload"))
    r = soccer.match_odds(raw).collect()[0]
    assert r.event_players[0].player_key == "P1" and r.team_results.home["points"] == 2.0
    assert [(s.player_key, s.stats["duels"]) for s in r.player_game_stats] == [("P1", 5.0)]
    assert r.markets[0].bookmakers[0].bookmaker_name == "bk" and r.markets[0].bookmakers[0].odds == "+120"
    doc2 = {"data": [{"eventID": "e2", "leagueID": "EPL",
                      "players": {"P1": {"teamID": "LIONS"}, "P2": {"teamID": "OWLS"}, "P3": {"teamID": "LIONS"}},
                      "results": {"game": {"P1": {"duels_won": 3, "duels_attempted": 5},
                                           "P2": {"duels_won": 1, "duels_attempted": 4},
                                           "P3": {"duels_won": 1}}}}]}
    raw2 = spark.createDataFrame([(json.dumps(doc2),)], "j string").select(
        F.from_json("j", soccer.ODDS_PAYLOAD).alias("payload"))
    rates = [(x.team_name, x.duel_win_percentage) for x in soccer.duel_win_rate(soccer.match_odds(raw2), "EPL").collect()]
    assert rates == [("LIONS", 60.0), ("OWLS", 25.0)]
