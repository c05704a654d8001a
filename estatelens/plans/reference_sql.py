"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

Every constant is a complete query over tables registered as views under their own
names (``raw_listings``, ``clean_listings``, ``quote_requests``). The tests run them in
DuckDB and compare with the Spark jobs. Shared steps are written once, as CTE text.
"""

from __future__ import annotations

from estatelens.functions.text import UNICODE_SPACES
from estatelens.schemas import MISSING_TOKENS

_SPACES = "||".join(f"chr({ord(c)})" for c in UNICODE_SPACES)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def _strip(e: str) -> str:
    return f"trim({e}, {_SPACES})"


def _num(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, {_NUMBER}) THEN TRY_CAST({e} AS DOUBLE) END)"


def _tok(c: str, alias: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {alias}"


def _measure(e: str, suffix: str) -> str:
    return _num(_strip(f"replace(replace({e}, '{suffix}', ''), ',', '.')"))


def _price(e: str) -> str:
    low = f"lower({e})"
    mult = (
        f"(CASE WHEN contains({low}, 'tỷ/m²') THEN 1000.0::DOUBLE "
        f"WHEN contains({low}, 'đ/m²') THEN 0.000001::DOUBLE ELSE 1.0::DOUBLE END)"
    )
    text = f"replace(replace(replace(replace(replace({low}, 'tỷ/m²', ''), 'triệu/m²', ''), 'đ/m²', ''), '.', ''), ',', '.')"
    return f"({_num(_strip(text))} * {mult})"


FLOORS = _measure("CASE WHEN num_floors = 'Nhiều hơn 10' THEN '11' ELSE num_floors END", " tầng")
BEDROOMS = _measure("CASE WHEN num_bed_rooms = 'nhiều hơn 10 phòng' THEN '11' ELSE num_bed_rooms END", " phòng")
AREA = _measure("squared_meter_area", " m²")
PRICE = _price("price_in_million_per_square_meter")
DISTRICT = _strip("replace(district, 'Quận', '')")
WARD = _strip("replace(ward, 'Phường', '')")
STREET = _strip("split_part(coalesce(address, 'nan'), ',', 1)")

CONTENT = (
    "date, address, district, ward, type_of_housing, legal_paper, num_floors, num_bed_rooms, "
    "squared_meter_area, price_in_million_per_square_meter"
)

# Distinct export lines with tokens nulled, in working names.
TOKEN_ROWS = f"""
lines AS (SELECT DISTINCT * FROM raw_listings),
tok AS (
  SELECT row_id, {_tok('ngay', 'date')}, {_tok('dia_chi', 'address')}, {_tok('quan', 'district')},
         {_tok('huyen', 'ward')}, {_tok('loai_hinh_nha_o', 'type_of_housing')},
         {_tok('giay_to_phap_ly', 'legal_paper')}, {_tok('so_tang', 'num_floors')},
         {_tok('so_phong_ngu', 'num_bed_rooms')}, {_tok('dien_tich', 'squared_meter_area')},
         {_tok('dai', 'dai')}, {_tok('rong', 'rong')},
         {_tok('gia_m2', 'price_in_million_per_square_meter')}, ingested_at
  FROM lines)"""

DEDUP = f"""
dedup AS (
  SELECT min(row_id) AS listing_id, {CONTENT}, count(DISTINCT row_id) AS copies
  FROM tok GROUP BY {CONTENT})"""


def _parsed(source: str, id_col: str) -> str:
    return f"""
parsed AS (
  SELECT {id_col} AS listing_id, date, address, {DISTRICT} AS district, {WARD} AS ward, type_of_housing,
         legal_paper, {FLOORS} AS num_floors, {BEDROOMS} AS num_bed_rooms, {AREA} AS squared_meter_area,
         {PRICE} AS price_in_million_per_square_meter, {STREET} AS street
  FROM {source})"""


# Range filter, null-key drop and peer-group fences over parsed listings.
KEPT = """
valid AS (
  SELECT * FROM parsed
  WHERE squared_meter_area BETWEEN 10 AND 1000
    AND price_in_million_per_square_meter BETWEEN 5 AND 1000 AND num_floors <= 15
    AND district IS NOT NULL AND type_of_housing IS NOT NULL),
fences AS (
  SELECT district, type_of_housing, count(*) AS n,
         quantile_cont(price_in_million_per_square_meter, 0.25) AS q1,
         quantile_cont(price_in_million_per_square_meter, 0.75) AS q3
  FROM valid GROUP BY district, type_of_housing),
kept AS (
  SELECT v.* FROM valid v JOIN fences f USING (district, type_of_housing)
  WHERE f.n < 5 OR v.price_in_million_per_square_meter
        BETWEEN f.q1 - 3.0 * (f.q3 - f.q1) AND f.q3 + 3.0 * (f.q3 - f.q1))"""

IMPUTED = """
lvl1 AS (
  SELECT *, median(num_floors) OVER (PARTITION BY district, type_of_housing) AS m1f,
            median(num_bed_rooms) OVER (PARTITION BY district, type_of_housing) AS m1b
  FROM kept),
lvl1f AS (
  SELECT *, coalesce(num_floors, m1f) AS f1, coalesce(num_bed_rooms, m1b) AS b1 FROM lvl1),
lvl2 AS (
  SELECT *, median(f1) OVER (PARTITION BY district) AS m2f, median(b1) OVER (PARTITION BY district) AS m2b
  FROM lvl1f),
lvl2f AS (SELECT *, coalesce(f1, m2f) AS f2, coalesce(b1, m2b) AS b2 FROM lvl2),
lvl3 AS (SELECT *, median(f2) OVER () AS m3f, median(b2) OVER () AS m3b FROM lvl2f),
imputed AS (
  SELECT *, coalesce(f2, m3f) AS f3, coalesce(b2, m3b) AS b3,
    CASE WHEN num_floors IS NOT NULL THEN 'observed' WHEN m1f IS NOT NULL THEN 'group'
         WHEN m2f IS NOT NULL THEN 'district' WHEN m3f IS NOT NULL THEN 'overall' END AS floors_level,
    CASE WHEN num_bed_rooms IS NOT NULL THEN 'observed' WHEN m1b IS NOT NULL THEN 'group'
         WHEN m2b IS NOT NULL THEN 'district' WHEN m3b IS NOT NULL THEN 'overall' END AS bedrooms_level
  FROM lvl3)"""

CLEANED = """
cleaned AS (
  SELECT listing_id, date, address, district, ward, type_of_housing,
         coalesce(legal_paper, 'Chưa rõ') AS legal_paper,
         CAST(round_even(f3, 0) AS BIGINT) AS num_floors, CAST(round_even(b3, 0) AS BIGINT) AS num_bed_rooms,
         squared_meter_area, price_in_million_per_square_meter, street
  FROM imputed)"""

RAW_CLEAN_CTES = ",".join([TOKEN_ROWS, DEDUP, _parsed("dedup", "listing_id"), KEPT, IMPUTED, CLEANED])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# Raw export ----------------------------------------------------------------------------

RAW_MISSING_TOKENS_TO_NULL = _with(TOKEN_ROWS) + """
SELECT row_id, date AS ngay, address AS dia_chi, district AS quan, ward AS huyen,
       type_of_housing AS loai_hinh_nha_o, legal_paper AS giay_to_phap_ly, num_floors AS so_tang,
       num_bed_rooms AS so_phong_ngu, squared_meter_area AS dien_tich, dai, rong,
       price_in_million_per_square_meter AS gia_m2, ingested_at
FROM tok"""

RENAME_RAW_HEADERS = """
SELECT DISTINCT row_id, ngay AS date, dia_chi AS address, quan AS district, huyen AS ward,
       loai_hinh_nha_o AS type_of_housing, giay_to_phap_ly AS legal_paper, so_tang AS num_floors,
       so_phong_ngu AS num_bed_rooms, dien_tich AS squared_meter_area, dai, rong,
       gia_m2 AS price_in_million_per_square_meter, ingested_at
FROM raw_listings"""

DROP_NOISE_COLUMNS = """
SELECT ngay AS date, dia_chi AS address, quan AS district, huyen AS ward,
       loai_hinh_nha_o AS type_of_housing, giay_to_phap_ly AS legal_paper, so_tang AS num_floors,
       so_phong_ngu AS num_bed_rooms, dien_tich AS squared_meter_area,
       gia_m2 AS price_in_million_per_square_meter, ingested_at
FROM raw_listings"""

DEDUP_RAW_LISTINGS = _with(TOKEN_ROWS, DEDUP) + "\nSELECT * FROM dedup"

PREVIEW_FIRST_ROWS = """
SELECT DISTINCT * FROM raw_listings
WHERE row_id IN (SELECT DISTINCT row_id FROM raw_listings ORDER BY row_id LIMIT 10)
ORDER BY row_id"""

RAW_ROW_COUNT_AUDIT = _with(TOKEN_ROWS, DEDUP) + """
SELECT 'lines' AS stage, (SELECT count(*) FROM raw_listings) AS rows, 14::BIGINT AS columns
UNION ALL SELECT 'export_rows', (SELECT count(DISTINCT row_id) FROM raw_listings), 14
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM dedup), 10"""

STRIP_ADMIN_WORDS = _with(TOKEN_ROWS) + f"\nSELECT row_id, {DISTRICT} AS district, {WARD} AS ward FROM tok"
EXTRACT_STREET = _with(TOKEN_ROWS) + f"\nSELECT row_id, {STREET} AS street FROM tok"
PARSE_FLOOR_AND_ROOM_COUNTS = _with(TOKEN_ROWS) + (
    f"\nSELECT row_id, {FLOORS} AS num_floors, {BEDROOMS} AS num_bed_rooms FROM tok"
)
PARSE_AREA = _with(TOKEN_ROWS) + f"\nSELECT row_id, {AREA} AS squared_meter_area FROM tok"
PARSE_UNIT_PRICE = _with(TOKEN_ROWS) + f"\nSELECT row_id, {PRICE} AS price_in_million_per_square_meter FROM tok"
FILL_UNKNOWN_LEGAL_PAPER = _with(TOKEN_ROWS) + "\nSELECT row_id, coalesce(legal_paper, 'Chưa rõ') AS legal_paper FROM tok"

FILTER_VALID_RANGES = _with(TOKEN_ROWS, _parsed("tok", "row_id")) + """
SELECT listing_id AS row_id, squared_meter_area, price_in_million_per_square_meter, num_floors
FROM parsed
WHERE squared_meter_area BETWEEN 10 AND 1000 AND price_in_million_per_square_meter BETWEEN 5 AND 1000
  AND num_floors <= 15"""

PARSE_FAILURE_REPORT = _with(TOKEN_ROWS, f"""
cells AS (
  SELECT 'floors' AS field, num_floors AS text, {FLOORS} IS NULL AS failed FROM tok
  UNION ALL SELECT 'bedrooms', num_bed_rooms, {BEDROOMS} IS NULL FROM tok
  UNION ALL SELECT 'area', squared_meter_area, {AREA} IS NULL FROM tok
  UNION ALL SELECT 'unit_price', price_in_million_per_square_meter, {PRICE} IS NULL FROM tok),
present AS (SELECT * FROM cells WHERE text IS NOT NULL),
texts AS (SELECT field, text, count(*) AS n FROM present WHERE failed GROUP BY field, text),
ranked AS (
  SELECT field, text, row_number() OVER (PARTITION BY field ORDER BY n DESC, text) AS r FROM texts)""") + """
SELECT p.field, count(*) AS present, count(*) FILTER (WHERE failed) AS failed,
       coalesce((SELECT list(text ORDER BY r) FROM ranked WHERE ranked.field = p.field AND r <= 5),
                []::VARCHAR[]) AS top_failures
FROM present p GROUP BY p.field"""

CLEAN_RAW_LISTINGS = _with(RAW_CLEAN_CTES) + "\nSELECT * FROM cleaned"

IMPUTE_COUNT_MEDIANS = _with(RAW_CLEAN_CTES) + """
SELECT listing_id, f3 AS num_floors, b3 AS num_bed_rooms, floors_level, bedrooms_level FROM imputed"""

ROUND_COUNTS_HALF_EVEN = _with(RAW_CLEAN_CTES) + """
SELECT listing_id, CAST(round_even(f3, 0) AS BIGINT) AS num_floors,
       CAST(round_even(b3, 0) AS BIGINT) AS num_bed_rooms
FROM imputed"""

DISTRICT_MEDIAN_UNIT_PRICE = _with(TOKEN_ROWS, DEDUP, _parsed("dedup", "listing_id"), KEPT) + """
SELECT district, count(*) AS listings, median(price_in_million_per_square_meter) AS median_price
FROM kept GROUP BY district"""

QUARANTINE_INVALID_RAW_LISTINGS = _with(TOKEN_ROWS, DEDUP, _parsed("dedup", "listing_id"), """
checked AS (
  SELECT *, CASE
      WHEN squared_meter_area IS NULL THEN 'area_missing'
      WHEN price_in_million_per_square_meter IS NULL THEN 'price_missing'
      WHEN num_floors IS NULL THEN 'floors_missing'
      WHEN NOT (squared_meter_area BETWEEN 10 AND 1000 AND price_in_million_per_square_meter BETWEEN 5 AND 1000
                AND num_floors <= 15) THEN 'out_of_range'
      WHEN district IS NULL OR type_of_housing IS NULL THEN 'group_key_missing' END AS pre
  FROM parsed),
fences AS (
  SELECT district, type_of_housing, count(*) AS n,
         quantile_cont(price_in_million_per_square_meter, 0.25) AS q1,
         quantile_cont(price_in_million_per_square_meter, 0.75) AS q3
  FROM checked WHERE pre IS NULL GROUP BY district, type_of_housing)""") + """
SELECT c.listing_id AS row_id, coalesce(c.pre, 'price_outlier') AS reason
FROM checked c LEFT JOIN fences f USING (district, type_of_housing)
WHERE c.pre IS NOT NULL
   OR (f.n >= 5 AND NOT c.price_in_million_per_square_meter
       BETWEEN f.q1 - 3.0 * (f.q3 - f.q1) AND f.q3 + 3.0 * (f.q3 - f.q1))
UNION ALL
SELECT DISTINCT row_id, 'duplicate' FROM tok WHERE row_id NOT IN (SELECT listing_id FROM dedup)"""

QUARANTINE_REASON_COUNTS = (
    "SELECT reason, count(*) AS lines, count(*) / (SELECT count(DISTINCT row_id) FROM raw_listings) AS share\n"
    "FROM (" + QUARANTINE_INVALID_RAW_LISTINGS + ") q GROUP BY reason"
)

REPOST_GROUPS = _with(TOKEN_ROWS, DEDUP) + """
SELECT district, count(*) AS listings, count(*) FILTER (WHERE copies >= 2) AS reposted,
       CAST(sum(copies - 1) AS BIGINT) AS extra_lines
FROM dedup GROUP BY district"""

LATE_RAW_LISTINGS = """
WITH lines AS (SELECT DISTINCT row_id, ngay, ingested_at FROM raw_listings),
dated AS (
  SELECT row_id, CASE WHEN regexp_full_match(ngay, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN TRY_CAST(ngay AS DATE) END AS posted, ingested_at
  FROM lines)
SELECT row_id, posted, ingested_at,
       CAST(date_diff('day', posted, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS delay_days
FROM dated
WHERE date_diff('day', posted, CAST(timezone('UTC', ingested_at) AS DATE)) > 30"""

# Clean table -----------------------------------------------------------------------------

REMOVE_GROUP_PRICE_OUTLIERS = """
WITH rows AS (SELECT * FROM clean_listings WHERE district IS NOT NULL AND type_of_housing IS NOT NULL),
fences AS (
  SELECT district, type_of_housing, count(*) AS n,
         quantile_cont(price_in_million_per_square_meter, 0.25) AS q1,
         quantile_cont(price_in_million_per_square_meter, 0.75) AS q3
  FROM rows GROUP BY district, type_of_housing)
SELECT r.listing_id, r.district, r.type_of_housing, r.price_in_million_per_square_meter
FROM rows r JOIN fences f USING (district, type_of_housing)
WHERE f.n < 5 OR r.price_in_million_per_square_meter
      BETWEEN f.q1 - 3.0 * (f.q3 - f.q1) AND f.q3 + 3.0 * (f.q3 - f.q1)"""

_CLEAN_TYPES = [
    ("listing_id", "bigint"), ("date", "string"), ("address", "string"), ("district", "string"),
    ("ward", "string"), ("type_of_housing", "string"), ("legal_paper", "string"), ("num_floors", "bigint"),
    ("num_bed_rooms", "bigint"), ("squared_meter_area", "double"),
    ("price_in_million_per_square_meter", "double"), ("street", "string"),
]
PROFILE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null "
    f"FROM clean_listings"
    for i, (c, t) in enumerate(_CLEAN_TYPES)
)

DESCRIBE_NUMERIC = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean_listings"
    for c in ["num_floors", "num_bed_rooms", "squared_meter_area", "price_in_million_per_square_meter"]
)

LOCATION_HIERARCHY = """
SELECT district,
       coalesce(list_sort(list_distinct(list(ward) FILTER (WHERE ward IS NOT NULL))), []::VARCHAR[]) AS wards
FROM clean_listings GROUP BY district"""

PEER_GROUP_PRICE_STATS = """
SELECT district, type_of_housing, count(*) AS listings,
       quantile_cont(price_in_million_per_square_meter, 0.25) AS q25,
       quantile_cont(price_in_million_per_square_meter, 0.5) AS median,
       quantile_cont(price_in_million_per_square_meter, 0.75) AS q75,
       median(squared_meter_area) AS median_area,
       median(squared_meter_area * price_in_million_per_square_meter) AS median_total
FROM clean_listings GROUP BY district, type_of_housing"""

WARD_PRICE_PER_M2 = """
SELECT district, ward, count(*) AS listings, median(price_in_million_per_square_meter) AS median_price
FROM clean_listings WHERE ward IS NOT NULL GROUP BY district, ward"""

DISTRICT_MONTHLY_PRICE_INDEX = """
WITH dated AS (
  SELECT *, substr(date, 1, 7) AS month FROM clean_listings
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL),
monthly AS (
  SELECT district, month, count(*) AS listings, median(price_in_million_per_square_meter) AS median_price
  FROM dated GROUP BY district, month)
SELECT *, median_price / first_value(median_price) OVER (PARTITION BY district ORDER BY month) AS price_index
FROM monthly"""

WARD_NAME_CONFLICTS = """
SELECT ward, list_sort(list_distinct(list(district))) AS districts, count(*) AS listings
FROM clean_listings WHERE ward IS NOT NULL GROUP BY ward
HAVING count(DISTINCT district) >= 2"""

CSV_ROUND_TRIP_CLEAN_LISTINGS = "SELECT * FROM clean_listings"

# Labels, fence, split and encoding ---------------------------------------------------------

SPLIT = "((('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80)"

TRAINING_ROWS = f"""
bounds AS (
  SELECT quantile_disc(price_in_million_per_square_meter, 0.05) AS pq05,
         quantile_disc(price_in_million_per_square_meter, 0.95) AS pq95,
         quantile_disc(squared_meter_area, 0.05) AS aq05, quantile_disc(squared_meter_area, 0.95) AS aq95
  FROM clean_listings),
trimmed AS (
  SELECT c.*, c.squared_meter_area * c.price_in_million_per_square_meter AS total_price,
         ln(1 + c.squared_meter_area * c.price_in_million_per_square_meter) AS label_log,
         {SPLIT} AS is_train
  FROM clean_listings c, bounds b
  WHERE c.price_in_million_per_square_meter BETWEEN b.pq05 - 0.5 * (b.pq95 - b.pq05) AND b.pq95 + 0.5 * (b.pq95 - b.pq05)
    AND c.squared_meter_area BETWEEN b.aq05 - 0.5 * (b.aq95 - b.aq05) AND b.aq95 + 0.5 * (b.aq95 - b.aq05)),
prior AS (SELECT count(*) AS n_train, avg(label_log) AS prior FROM trimmed WHERE is_train),
cats AS (
  SELECT 'district' AS feature, district AS category, label_log FROM trimmed WHERE is_train
  UNION ALL SELECT 'ward', ward, label_log FROM trimmed WHERE is_train
  UNION ALL SELECT 'street', street, label_log FROM trimmed WHERE is_train
  UNION ALL SELECT 'type_of_housing', type_of_housing, label_log FROM trimmed WHERE is_train
  UNION ALL SELECT 'legal_paper', legal_paper, label_log FROM trimmed WHERE is_train),
maps AS (
  SELECT feature, category, count(*) AS n,
         (sum(label_log) + 10 * any_value(prior.prior)) / (count(*) + 10) AS encoded
  FROM cats, prior WHERE category IS NOT NULL GROUP BY feature, category),
encoded AS (
  SELECT t.*,
    coalesce(md.encoded, p.prior) AS district_encoded, coalesce(mw.encoded, p.prior) AS ward_encoded,
    coalesce(ms.encoded, p.prior) AS street_encoded, coalesce(mt.encoded, p.prior) AS type_of_housing_encoded,
    coalesce(ml.encoded, p.prior) AS legal_paper_encoded
  FROM trimmed t CROSS JOIN prior p
  LEFT JOIN maps md ON md.feature = 'district' AND md.category = t.district
  LEFT JOIN maps mw ON mw.feature = 'ward' AND mw.category = t.ward
  LEFT JOIN maps ms ON ms.feature = 'street' AND ms.category = t.street
  LEFT JOIN maps mt ON mt.feature = 'type_of_housing' AND mt.category = t.type_of_housing
  LEFT JOIN maps ml ON ml.feature = 'legal_paper' AND ml.category = t.legal_paper)"""

ADD_PRICE_LABEL = """
SELECT listing_id, squared_meter_area * price_in_million_per_square_meter AS total_price,
       ln(1 + squared_meter_area * price_in_million_per_square_meter) AS label_log
FROM clean_listings"""

PRICE_AREA_QUANTILES = """
SELECT quantile_disc(price_in_million_per_square_meter, 0.05) AS price_q05,
       quantile_disc(price_in_million_per_square_meter, 0.95) AS price_q95,
       quantile_disc(squared_meter_area, 0.05) AS area_q05, quantile_disc(squared_meter_area, 0.95) AS area_q95
FROM clean_listings"""

TRIM_QUANTILE_FENCE = _with(TRAINING_ROWS) + (
    "\nSELECT listing_id, squared_meter_area, price_in_million_per_square_meter FROM trimmed"
)
SPLIT_TRAIN_TEST = f"SELECT listing_id, {SPLIT} AS is_train FROM clean_listings"
TARGET_PRIOR = _with(TRAINING_ROWS) + "\nSELECT n_train, prior FROM prior"
FIT_TARGET_ENCODING = _with(TRAINING_ROWS) + "\nSELECT feature, category, n, encoded FROM maps"
APPLY_TARGET_ENCODING = _with(TRAINING_ROWS) + """
SELECT listing_id, district_encoded, ward_encoded, street_encoded, type_of_housing_encoded, legal_paper_encoded
FROM encoded"""
CATEGORY_DOMAINS = _with(TRAINING_ROWS) + """
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) AS INTEGER) AS position
FROM maps WHERE feature IN ('type_of_housing', 'legal_paper')"""
ASSEMBLE_FEATURES = _with(TRAINING_ROWS) + """
SELECT listing_id,
       [district_encoded, ward_encoded, street_encoded, type_of_housing_encoded, legal_paper_encoded,
        CAST(num_floors AS DOUBLE), CAST(num_bed_rooms AS DOUBLE), squared_meter_area] AS features,
       is_train
FROM encoded"""

# Quote requests ----------------------------------------------------------------------------

REQUESTS = """
requests AS (SELECT DISTINCT * FROM quote_requests),
completed AS (
  SELECT request_id, requested_at, district, ward, type_of_housing, legal_paper,
         coalesce(squared_meter_area, 50.0) AS squared_meter_area, coalesce(num_floors, 3) AS num_floors,
         coalesce(num_bed_rooms, 3) AS num_bed_rooms, coalesce(street, 'Unknown') AS street
  FROM requests),
known_wards AS (SELECT DISTINCT district, ward FROM clean_listings WHERE ward IS NOT NULL),
known_districts AS (SELECT DISTINCT district FROM clean_listings)"""


def _checked(source: str) -> str:
    return f"""
checked AS (
  SELECT r.request_id, CASE
      WHEN r.district IS NULL OR r.district NOT IN (SELECT district FROM known_districts) THEN 'district'
      WHEN NOT EXISTS (SELECT 1 FROM known_wards k WHERE k.district = r.district AND k.ward = r.ward) THEN 'ward'
      WHEN r.type_of_housing IS NULL OR r.type_of_housing NOT IN
           (SELECT category FROM maps WHERE feature = 'type_of_housing') THEN 'type_of_housing'
      WHEN r.legal_paper IS NULL OR r.legal_paper NOT IN
           (SELECT category FROM maps WHERE feature = 'legal_paper') THEN 'legal_paper'
      WHEN r.squared_meter_area IS NULL OR r.squared_meter_area < 10 THEN 'area'
      WHEN r.num_floors IS NULL OR r.num_floors < 1 THEN 'floors' END AS reason
  FROM {source} r)"""


COMPLETE_QUOTE_REQUESTS = _with(REQUESTS) + """
SELECT request_id, district, ward, type_of_housing, legal_paper, squared_meter_area, num_floors,
       num_bed_rooms, street
FROM completed"""
VALIDATE_QUOTE_REQUESTS = _with(TRAINING_ROWS, REQUESTS, _checked("requests")) + """
SELECT request_id, reason IS NULL AS valid, reason FROM checked"""
INVALID_QUOTE_REASONS = _with(TRAINING_ROWS, REQUESTS, _checked("completed")) + """
SELECT reason, count(*) AS requests, count(*) / (SELECT count(*) FROM checked) AS share
FROM checked WHERE reason IS NOT NULL GROUP BY reason"""
COMPARABLE_LISTINGS_FOR_QUOTES = _with(TRAINING_ROWS, REQUESTS, _checked("completed"), """
listings AS (
  SELECT * REPLACE (min(listing_id) AS listing_id) FROM clean_listings
  GROUP BY date, address, district, ward, type_of_housing, legal_paper, num_floors, num_bed_rooms, squared_meter_area,
           price_in_million_per_square_meter, street),
pairs AS (
  SELECT r.request_id, l.*, round(abs(l.squared_meter_area - r.squared_meter_area), 2) AS area_gap,
         coalesce(l.ward = r.ward, false) AS same_ward
  FROM completed r JOIN checked c ON c.request_id = r.request_id AND c.reason IS NULL
  JOIN listings l ON l.district = r.district AND l.type_of_housing = r.type_of_housing),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY area_gap, same_ward DESC, date DESC NULLS LAST, listing_id) AS place
  FROM pairs)""") + """
SELECT request_id, place, listing_id, area_gap, price_in_million_per_square_meter FROM placed WHERE place <= 5"""
UNSEEN_CATEGORY_RATES = _with(TRAINING_ROWS, REQUESTS, """
cells AS (
  SELECT 'district' AS feature, district AS value FROM completed
  UNION ALL SELECT 'ward', ward FROM completed
  UNION ALL SELECT 'street', street FROM completed
  UNION ALL SELECT 'type_of_housing', type_of_housing FROM completed
  UNION ALL SELECT 'legal_paper', legal_paper FROM completed)""") + """
SELECT c.feature, count(*) AS requests, count(*) FILTER (WHERE m.category IS NULL) AS unseen,
       count(*) FILTER (WHERE m.category IS NULL) / count(*) AS share
FROM cells c LEFT JOIN maps m ON m.feature = c.feature AND m.category = c.value
GROUP BY c.feature"""
QUOTE_REQUEST_DEDUP = _with(REQUESTS, """
ordered AS (
  SELECT *, lag(requested_at) OVER (
      PARTITION BY district, ward, type_of_housing, legal_paper, squared_meter_area, num_floors,
                   num_bed_rooms, street
      ORDER BY requested_at, request_id) AS prev_at
  FROM requests)""") + """
SELECT request_id, requested_at, district, ward, type_of_housing, legal_paper, squared_meter_area,
       num_floors, num_bed_rooms, street
FROM ordered
WHERE prev_at IS NULL OR epoch_us(requested_at) - epoch_us(prev_at) > 10000000"""


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    names = [
        "raw_missing_tokens_to_null", "rename_raw_headers", "drop_noise_columns",
        "dedup_raw_listings", "preview_first_rows", "raw_row_count_audit", "strip_admin_words",
        "extract_street", "parse_floor_and_room_counts", "parse_area", "parse_unit_price",
        "fill_unknown_legal_paper", "filter_valid_ranges", "parse_failure_report", "clean_raw_listings",
        "impute_count_medians", "round_counts_half_even", "district_median_unit_price",
        "quarantine_invalid_raw_listings", "quarantine_reason_counts", "repost_groups", "late_raw_listings",
        "remove_group_price_outliers", "profile_columns", "describe_numeric", "location_hierarchy",
        "peer_group_price_stats", "ward_price_per_m2", "district_monthly_price_index", "ward_name_conflicts",
        "csv_round_trip_clean_listings", "add_price_label", "price_area_quantiles", "trim_quantile_fence",
        "split_train_test", "target_prior", "fit_target_encoding", "apply_target_encoding",
        "category_domains", "assemble_features", "complete_quote_requests",
        "validate_quote_requests", "invalid_quote_reasons", "unseen_category_rates", "quote_request_dedup",
        "comparable_listings_for_quotes",
    ]
    return {n: globals()[n.upper()] for n in names}
