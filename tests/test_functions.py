"""Unit tests for column expressions, using explicit input and expected values."""

from datetime import date, datetime
from ipaddress import ip_network

import pytest
from pyspark.sql.functions import col

from flowloom.days import DayRange
from flowloom.functions import file_names, names, times, volumes
from flowloom.functions.addresses import address_block
from flowloom.schemas import LONG, TEXT, TIME, build_schema
from tests.rows import table


def assert_maps(spark, column_fn, data_type, expected: dict) -> None:
    input_df = table(spark, zip(expected), build_schema(("value", data_type)))
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_one_leading_handle_is_removed(spark):
    expected = {
        "EX-AS - Example": "Example",
        "EX-AS ACME Telescope": "ACME Telescope",
        "EX-AS  Example": "Example",
        "AS1-NET Hosting": "AS1-NET Hosting",
        "A Small ISP": "A Small ISP",
        " EX-AS Padded": " EX-AS Padded",
        "Two\nEX-AS lines": "Two\nEX-AS lines",
        "ALONE": "ALONE",
    }
    assert_maps(spark, names.strip_handle, TEXT, expected)


def test_keywords_match_substrings_and_ignore_only_ascii_case(spark):
    expected = {
        "COMMUNICATIONS": "Y",
        "BIGLAB-AS Org": "Y",
        "Réseau": "N",
        "ſchool": "N",
    }
    assert_maps(spark, names.research_flag, TEXT, expected)


@pytest.mark.parametrize(
    ("keywords", "expected"),
    [(["r.d"], {"R.D": "Y", "red": "N"}), ([], {"University": "N"})],
)
def test_custom_keywords_match_literally(spark, keywords, expected):
    assert_maps(spark, lambda name: names.research_flag(name, keywords), TEXT, expected)


def test_region_lookup_ignores_case_but_not_whitespace(spark):
    expected = {"CA": "nz_canada", "pl": "europe", " au": "other", None: "other"}
    assert_maps(spark, names.region, TEXT, expected)


def test_home_countries_sort_first(spark):
    expected = {"nz.A": "aa:nz", "AU.B": "aa:AU", "Au.C": "bb:Au", "__.D": "bb:__"}
    assert_maps(spark, names.home_first_key, TEXT, expected)


def test_address_block_matches_stdlib_ip_network(spark):
    prefix_lengths = {
        "192.0.2.77": 24,
        "2001:DB8:a:1::18": 48,
        "2001:db8::1": 48,
        "2001::5:6": 48,
    }
    prefix_lengths |= dict.fromkeys(
        ["::", "::1", "1::3:4:5:6:7:8", "64:ff9b::192.0.2.1", "a00:b0::"], 48
    )
    addresses_df = table(spark, zip(prefix_lengths), build_schema(("value", TEXT)))
    for address, block in addresses_df.select(
        "value", address_block(col("value"))
    ).collect():
        assert ip_network(block) == ip_network(
            (address, prefix_lengths[address]), strict=False
        )


def test_equivalent_address_notations_map_to_same_block(spark):
    ipv6 = ["2001:db8:1::5", "2001:0DB8:0001::5", "2001:db8:01:0:0:0:0:5"]
    ipv4 = [
        "192.0.2.1",
        "::ffff:192.0.2.1",
        "::FFFF:c000:0201",
        "0:0:0:0:0000:ffff:192.0.2.9",
    ]
    expected = dict.fromkeys(ipv6, "2001:db8:1::/48") | dict.fromkeys(
        ipv4, "192.0.2.0/24"
    )
    assert_maps(spark, address_block, TEXT, expected)


def test_format_bytes_rounds_half_up(spark):
    expected = {
        0: "0.0TB",
        249_999_999_999: "0.2TB",
        250_000_000_000: "0.3TB",
        1_250_000_000_000_000: "1250.0TB",
        2**63 - 1: "9223372.0TB",
    }
    assert_maps(spark, volumes.format_bytes, LONG, expected)


def test_filename_date_parsing_requires_full_match_and_valid_date(spark):
    expected = {
        "aggregated_netflow.a.20230101.20240229.csv": date(2024, 2, 29),
        "aggregated_netflow.a.20230229.csv": None,
        "aggregated_netflow.a.00000101.csv": None,
        "aggregated_netflow..20240229.csv": None,
        "aggregated_netflow.a.20240229.csv\n": None,
        "old_aggregated_netflow.a.20240229.csv": None,
    }
    assert_maps(spark, file_names.day_of, TEXT, expected)


def test_floor_time_ignores_session_timezone_and_handles_pre_epoch_timestamps(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23),
    }
    assert_maps(
        spark, lambda timestamp: times.floor_time(timestamp, times.HOUR), TIME, expected
    )


def test_day_range_handles_leap_years_and_rejects_reversed_bounds():
    assert [len(DayRange.month(year, 2)) for year in (2023, 2024)] == [28, 29]
    with pytest.raises(ValueError, match="before its first day"):
        DayRange(date(2024, 2, 2), date(2024, 2, 1))
