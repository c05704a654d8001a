"""Schemas, column names and the housing preset's constants.

The literal values here must match the listing export exactly (text is NFC Vietnamese),
so they are kept together and in natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export: text columns in export order (ASCII snake case of the Vietnamese headers).
RAW_TEXT_COLUMNS = [
    "ngay", "dia_chi", "quan", "huyen", "loai_hinh_nha_o", "giay_to_phap_ly",
    "so_tang", "so_phong_ngu", "dien_tich", "dai", "rong", "gia_m2",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

# Headers of the CSV export, as written by the listing site, mapped to raw column names.
EXPORT_HEADERS = {
    "Ngày": "ngay",
    "Địa chỉ": "dia_chi",
    "Quận": "quan",
    "Huyện": "huyen",
    "Loại hình nhà ở": "loai_hinh_nha_o",
    "Giấy tờ pháp lý": "giay_to_phap_ly",
    "Số tầng": "so_tang",
    "Số phòng ngủ": "so_phong_ngu",
    "Diện tích": "dien_tich",
    "Dài": "dai",
    "Rộng": "rong",
    "Giá/m2": "gia_m2",
}
# Header spellings accepted for the export index column (pandas writes it unnamed).
ROW_ID_HEADERS = ["row_id", "", "Unnamed: 0", "_c0"]

# Working names of the ten content columns (the "Huyện" column holds the ward).
RENAME_MAP = {
    "ngay": "date",
    "dia_chi": "address",
    "quan": "district",
    "huyen": "ward",
    "loai_hinh_nha_o": "type_of_housing",
    "giay_to_phap_ly": "legal_paper",
    "so_tang": "num_floors",
    "so_phong_ngu": "num_bed_rooms",
    "dien_tich": "squared_meter_area",
    "gia_m2": "price_in_million_per_square_meter",
}
CONTENT_COLUMNS = list(RENAME_MAP.values())

# Columns that are not part of a listing's content: the export index and the
# length and width measures, under either naming.
NOISE_COLUMNS = ["row_id", "dai", "rong", "length_meter", "width_meter"]

# Cells that pandas.read_csv treats as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Administrative words removed from location names: "Quận" (urban district), "Phường" (ward).
ADMIN_WORDS = {"district": "Quận", "ward": "Phường"}

# Text given to the street of a listing without an address.
NULL_STREET = "nan"

# Top-coded count labels ("more than 10") and the number they stand for.
TOP_CODED_COUNTS = {
    "num_floors": ("Nhiều hơn 10", "11"),
    "num_bed_rooms": ("nhiều hơn 10 phòng", "11"),
}
# Unit suffixes removed before reading a measure: floors, rooms, square metres.
MEASURE_SUFFIXES = {
    "num_floors": " tầng",
    "num_bed_rooms": " phòng",
    "squared_meter_area": " m²",
}
# Unit-price units after lower-casing: billion, million and single dong per m².
PRICE_UNIT_BILLION = "tỷ/m²"
PRICE_UNIT_MILLION = "triệu/m²"
PRICE_UNIT_DONG = "đ/m²"

# Plausible ranges, bounds inclusive; None leaves that side open.
VALID_RANGES = {
    "squared_meter_area": (10.0, 1000.0),
    "price_in_million_per_square_meter": (5.0, 1000.0),
    "num_floors": (None, 15.0),
}

PEER_GROUP = ["district", "type_of_housing"]
IMPUTE_LEVELS = [("group", ["district", "type_of_housing"]), ("district", ["district"]), ("overall", [])]
COUNT_COLUMNS = ["num_floors", "num_bed_rooms"]

# Legal-paper status given to listings without one: "Chưa rõ" ("unknown").
UNKNOWN_LEGAL_PAPER = "Chưa rõ"

CLEAN_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("type_of_housing", T.StringType()),
    T.StructField("legal_paper", T.StringType()),
    T.StructField("num_floors", T.LongType()),
    T.StructField("num_bed_rooms", T.LongType()),
    T.StructField("squared_meter_area", T.DoubleType()),
    T.StructField("price_in_million_per_square_meter", T.DoubleType()),
    T.StructField("street", T.StringType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

QUOTE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("district", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("type_of_housing", T.StringType()),
    T.StructField("legal_paper", T.StringType()),
    T.StructField("squared_meter_area", T.DoubleType()),
    T.StructField("num_floors", T.LongType()),
    T.StructField("num_bed_rooms", T.LongType()),
    T.StructField("street", T.StringType()),
])
QUOTE_FORM_COLUMNS = [
    "district", "ward", "type_of_housing", "legal_paper",
    "squared_meter_area", "num_floors", "num_bed_rooms", "street",
]

# Model inputs, in vector order.
CATEGORICAL_FEATURES = ["district", "ward", "street", "type_of_housing", "legal_paper"]
NUMERIC_FEATURES = ["num_floors", "num_bed_rooms", "squared_meter_area"]
FEATURE_COLUMNS = [c + "_encoded" for c in CATEGORICAL_FEATURES] + NUMERIC_FEATURES

LABEL = "label_log"
TOTAL_PRICE = "total_price"
UNIT_PRICE = "price_in_million_per_square_meter"
AREA = "squared_meter_area"

# Training defaults.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
FENCE_PROBS = (0.05, 0.95)
FENCE_WIDTH = 0.5
ENCODING_SMOOTHING = 10.0
FOREST_PARAMS = {"numTrees": 50, "maxDepth": 10, "seed": 42}
BOOSTED_PARAMS = {"maxIter": 100, "maxDepth": 8, "stepSize": 0.1, "seed": 42}
BLEND_WEIGHTS = {"p_rf": 0.6, "p_gbt": 0.4}

# Values a quote form supplies for fields it does not ask for or that are left empty.
QUOTE_DEFAULTS = {"street": "Unknown", "num_bed_rooms": 3, "squared_meter_area": 50.0, "num_floors": 3}
MIN_QUOTE_AREA = 10.0
MIN_QUOTE_FLOORS = 1
