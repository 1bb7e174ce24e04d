"""DuckDB reference queries that compute the expected output of the profile jobs from the raw inputs."""

from tillhouse.sources.sql import WHITESPACE_CHARS, lower, safe_divide, trim

_AGE_BANDS = ("18_24", "25_29", "30_34", "35_39", "40_49", "50_plus")
_BAND_OF_BIRTH_YEAR = """
    CASE WHEN birth_year > 2007 THEN 'under_18' WHEN birth_year > 2000 THEN '18_24'
        WHEN birth_year > 1995 THEN '25_29' WHEN birth_year > 1990 THEN '30_34' WHEN birth_year > 1985 THEN '35_39'
        WHEN birth_year > 1975 THEN '40_49' WHEN birth_year IS NOT NULL THEN '50_plus' END"""

DWD_USER_BEHAVIOR = f"""
    SELECT user_id, event_time::DATE AS event_date, event_time, {lower(trim("b.event_type"))} AS event_type,
        nullif(b.category_id, '') AS category_id, nullif(b.brand_id, '') AS brand_id,
        regexp_extract_all({lower("coalesce(b.search_keywords, '')")}, '[^,{WHITESPACE_CHARS}]+') AS search_keywords,
        nullif(b.device_type, '') AS device_type, nullif(b.os_version, '') AS os_version
    FROM (SELECT DISTINCT * FROM ods_user_behavior_log) b
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND {trim("b.event_type")} != ''"""

DWD_USER_PROFILE_CLEAN = f"""
    SELECT user_id, CASE WHEN p.birth_year BETWEEN 1920 AND 2015 THEN p.birth_year END AS birth_year,
        CASE {lower(trim("p.gender"))} WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' END AS gender,
        CASE WHEN p.height BETWEEN 100 AND 250 THEN p.height END AS height,
        CASE WHEN p.weight BETWEEN 30 AND 200 THEN p.weight END AS weight,
        CASE WHEN year(p.birthday) BETWEEN 1920 AND 2015 THEN p.birthday END AS birthday
    FROM ods_user_profile p"""

USER_BEHAVIOR_WIDE = f"""
    SELECT user_id, event_type, category_id, nullif(array_to_string(b.search_keywords, ' '), '') AS search_keywords,
        device_type, birth_year, height, weight, birthday
    FROM ({DWD_USER_BEHAVIOR}) b LEFT JOIN ({DWD_USER_PROFILE_CLEAN}) USING (user_id)"""


def _feature_shares_sql(feature: str) -> str:
    return f"""
        SELECT user_id, '{feature}' AS feature, {feature}_id AS feature_key,
            {safe_divide("count(*)", "sum(count(*)) OVER (PARTITION BY user_id)")} AS score
        FROM behavior WHERE {feature}_id IS NOT NULL GROUP BY user_id, {feature}_id"""


DWS_USER_BEHAVIOR_AGG = rf"""
    WITH behavior AS (SELECT *, strftime(event_time, '%H:%M') AS clock FROM ({DWD_USER_BEHAVIOR})),
    tags AS (
        SELECT parts[1] AS word, parts[2] AS tag
        FROM (
            SELECT string_split(unnest(regexp_split_to_array(object_text, '[\r\n]')), ',') AS parts
            FROM word_files WHERE object_name = 'keyword_tags.csv')
        WHERE len(parts) = 2 AND word != '' AND tag != ''),
    items AS (SELECT DISTINCT * FROM ods_order_info WHERE user_id IS NOT NULL AND price > 0)
    {_feature_shares_sql("category")}
    UNION ALL {_feature_shares_sql("brand")}
    UNION ALL
    SELECT user_id, 'time_slot', slot_name, count(*)
    FROM behavior JOIN time_slot_config
        ON if(start_time <= end_time, clock BETWEEN start_time AND end_time, clock >= start_time OR clock <= end_time)
    GROUP BY user_id, slot_name
    UNION ALL
    SELECT DISTINCT user_id, 'keyword_tag', tag, 1
    FROM (SELECT user_id, unnest(search_keywords) AS word FROM behavior) JOIN tags USING (word)
    UNION ALL
    SELECT user_id, 'social', event_type, count(*) FROM behavior WHERE event_type IN ('comment', 'share', 'live')
    GROUP BY user_id, event_type
    UNION ALL
    SELECT user_id, 'price_sensitivity', 'all', avg((price < (SELECT median(price::DECIMAL(18, 3)) FROM items))::INT)
    FROM items GROUP BY user_id"""

PROFILE_INCREMENTAL_REFRESH = f"""
    SELECT user_id, category_id, count(*) AS event_count, max(event_time) AS last_event_time,
        {safe_divide("count(*)", "sum(count(*)) OVER (PARTITION BY user_id)")} AS preference
    FROM ({DWD_USER_BEHAVIOR}) WHERE category_id IS NOT NULL
    GROUP BY user_id, category_id"""

_BAND_WEIGHTS = " UNION ALL ".join(
    f"SELECT category_id, '{band}' AS band, age_{band} AS band_weight FROM category_weight"
    for band in _AGE_BANDS
)

PROFILE_AGE_TAG = f"""
    WITH best AS (
        SELECT user_id, band, round(sum(band_weight), 6) AS band_score
        FROM ({DWD_USER_BEHAVIOR}) JOIN ({_BAND_WEIGHTS}) USING (category_id)
        WHERE isfinite(band_weight)
        GROUP BY user_id, band
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY band_score DESC, band) = 1 AND band_score > 0)
    SELECT p.user_id, coalesce({_BAND_OF_BIRTH_YEAR}, band) AS age_tag,
        CASE WHEN birth_year IS NOT NULL THEN 'stated' WHEN band IS NOT NULL THEN 'inferred' ELSE 'none' END AS basis,
        band_score AS score
    FROM ({DWD_USER_PROFILE_CLEAN}) p LEFT JOIN best ON best.user_id = p.user_id AND birth_year IS NULL"""

PROFILE_GENDER_TAG = f"""
    WITH counts AS (
        SELECT user_id, gender, count(*) FILTER (gender_lean = 'female') AS female_count,
            count(*) FILTER (gender_lean = 'male') AS male_count,
            count(*) FILTER (gender_lean = 'family') AS family_count,
            greatest(female_count, male_count, family_count) AS top
        FROM ({DWD_USER_PROFILE_CLEAN}) LEFT JOIN ({DWD_USER_BEHAVIOR}) USING (user_id)
        LEFT JOIN category_weight USING (category_id)
        GROUP BY user_id, gender)
    SELECT user_id,
        CASE WHEN gender IS NOT NULL THEN gender WHEN top = 0 THEN NULL
            WHEN family_count = top OR female_count = male_count THEN 'family'
            WHEN female_count = top THEN 'female' ELSE 'male' END AS gender_tag,
        CASE WHEN gender IS NOT NULL THEN 'stated' WHEN top > 0 THEN 'inferred' ELSE 'none' END AS basis,
        female_count, male_count, family_count
    FROM counts"""


def _latest_reading_sql(measure: str, min_value: int, max_value: int) -> str:
    return f"""(
        SELECT user_id, last({measure} ORDER BY sync_time, {measure}) AS device_{measure}
        FROM ods_device_sync WHERE sync_time IS NOT NULL AND {measure} BETWEEN {min_value} AND {max_value} GROUP BY user_id)"""


def _resolved_measure_sql(measure: str) -> str:
    return f"""coalesce(device_{measure}, p.{measure}) AS {measure},
        CASE WHEN device_{measure} IS NOT NULL THEN 'device' WHEN p.{measure} IS NOT NULL THEN 'profile' END
            AS {measure}_source"""


PROFILE_BODY_RESOLUTION = f"""
    SELECT user_id, {_resolved_measure_sql("height")}, {_resolved_measure_sql("weight")}
    FROM ({DWD_USER_PROFILE_CLEAN}) p
    LEFT JOIN {_latest_reading_sql("height", 100, 250)} USING (user_id)
    LEFT JOIN {_latest_reading_sql("weight", 30, 200)} USING (user_id)"""

PROFILE_CONSTELLATION = f"""
    SELECT user_id, (
        SELECT min(sign_name)
        FROM (SELECT *, start_month * 100 + start_day AS opens, end_month * 100 + end_day AS closes FROM constellation)
        WHERE if(opens <= closes, born BETWEEN opens AND closes, born >= opens OR born <= closes)) AS constellation
    FROM (SELECT user_id, month(birthday) * 100 + day(birthday) AS born FROM ({DWD_USER_PROFILE_CLEAN}))"""

PROFILE_TAGS_WITHOUT_TIME = f"""
    SELECT user_id, age_tag, gender_tag, height, weight, constellation
    FROM ({PROFILE_AGE_TAG}) JOIN ({PROFILE_GENDER_TAG}) USING (user_id)
    JOIN ({PROFILE_BODY_RESOLUTION}) USING (user_id) JOIN ({PROFILE_CONSTELLATION}) USING (user_id)"""

CATEGORY_WEIGHT_FIT = f"""
    WITH banded AS MATERIALIZED (
        SELECT category_id, {_BAND_OF_BIRTH_YEAR} AS age_band
        FROM ({DWD_USER_BEHAVIOR}) JOIN ods_user_profile USING (user_id)
        WHERE category_id IS NOT NULL AND birth_year BETWEEN 1920 AND 2007),
    pairs AS (
        SELECT category_id, unnest((SELECT list(DISTINCT age_band) FROM banded)) AS age_band
        FROM (SELECT DISTINCT category_id FROM banded))
    SELECT *, (event_count / sum(event_count) OVER (PARTITION BY age_band))
        / (sum(event_count) OVER (PARTITION BY category_id) / sum(event_count) OVER ()) AS weight
    FROM (
        SELECT p.category_id, p.age_band, count(b.category_id) AS event_count
        FROM pairs p LEFT JOIN banded b ON b.category_id = p.category_id AND b.age_band = p.age_band GROUP BY ALL)"""

LABELLED_ACTIVE_USERS = f"""
    SELECT user_id, nullif({_BAND_OF_BIRTH_YEAR}, 'under_18') AS stated_band, gender AS stated_gender
    FROM ({DWD_USER_PROFILE_CLEAN}) SEMI JOIN ({PROFILE_INCREMENTAL_REFRESH}) USING (user_id)"""

PRICED_CATEGORY_ITEMS = """
    SELECT user_id, category_id, price FROM (SELECT DISTINCT * FROM ods_order_info)
    WHERE user_id IS NOT NULL AND category_id != '' AND price > 0"""
