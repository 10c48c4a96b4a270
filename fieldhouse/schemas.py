"""Fixed schemas of the raw league and travel tables, as Spark DDL strings.

Columns are listed in file order.  Team numbers, postal codes and airport
identifiers stay strings; exact survey figures are decimals.
"""

from pyspark.sql.types import StructType

RAW_MATCHES = (
    "matchid string, red1 string, red2 string, red3 string, "
    "blue1 string, blue2 string, blue3 string, redscore int, bluescore int"
)

RAW_TEAMS = (
    "team_number_yearly string, team_name_calc string, team_nickname string, team_city string, "
    "team_stateprov string, team_postalcode string, profile_year int, fk_program_seasons string, "
    "team_rookieyear int, team_web_url string, team_country string, countrycode string, "
    "team_type string, program_code_display string, program_name string, lat double, lon double"
)

RAW_EVENTS = (
    "event_name string, event_name_analyzed string, event_code string, fk_program_seasons string, "
    "event_subtype string, event_subtype_moniker string, event_type string, event_venue string, "
    "event_venue_sort string, event_venue_analyzed string, event_stateprov string, "
    "event_country string, event_city string, event_address1 string, event_address2 string, "
    "date_end date, date_start date, event_postalcode string, event_season int, "
    "capacity_total int, event_web_url string, flag_bag_and_tag_event boolean, "
    "program_code_display string, program_name string, flag_display_in_vims boolean, "
    "ff_event_type_sort_order string, countrycode string, open_capacity int, "
    "event_fee_currency string, hotel_document string, id string, lat double, lon double, "
    "event_venue_room string, event_fee_base string, community_event_contact_name_first string, "
    "community_event_contact_name_last string, community_event_contact_email string"
)

AIRPORTS = (
    "airport_seq_id string, airport_id string, airport string, display_airport_name string, "
    "display_airport_city_name_full string, airport_wac_seq_id2 string, airport_wac string, "
    "airport_country_name string, airport_country_code_iso string, airport_state_name string, "
    "airport_state_code string, airport_state_fips string, city_market_seq_id string, "
    "city_market_id string, display_city_market_name_full string, city_market_wac_seq_id2 string, "
    "city_market_wac string, lat_degrees string, lat_hemisphere string, lat_minutes string, "
    "lat_seconds string, latitude double, lon_degrees string, lon_hemisphere string, "
    "lon_minutes string, lon_seconds string, longitude double, airport_start_date string, "
    "airport_thru_date string, airport_is_closed boolean, airport_is_latest boolean, x string"
)

ROUTES = (
    "tbl string, year decimal(38,10), quarter int, citymarketid_1 decimal(38,10), "
    "citymarketid_2 decimal(38,10), city1 string, city2 string, nsmiles decimal(38,10), "
    "passengers decimal(38,10), fare decimal(38,10), carrier_lg string, large_ms decimal(38,10), "
    "fare_lg decimal(38,10), carrier_low string, lf_ms decimal(38,10), fare_low decimal(38,10)"
)

FARES = (
    "itinid string, mktid string, mktcoupons string, year int, quarter int, "
    "originairportid string, originairportseqid string, origincitymarketid string, origin string, "
    "origincountry string, originstatefips string, originstate string, originstatename string, "
    "originwac string, destairportid string, destairportseqid string, destcitymarketid string, "
    "dest string, destcountry string, deststatefips string, deststate string, "
    "deststatename string, destwac string, airportgroup string, wacgroup string, "
    "tkcarrierchange string, tkcarriergroup string, opcarrierchange string, "
    "opcarriergroup string, rpcarrier string, tkcarrier string, opcarrier string, "
    "bulkfare double, passengers string, mktfare double, mktdistance double, "
    "mktdistancegroup string, mktmilesflown double, nonstopmiles string, itingeotype string, "
    "mktgeotype string, xx string"
)

EVENT_FEED = (
    "key string, name string, event_code string, event_type int, city string, "
    "state_prov string, country string, start_date date, end_date date, year int, "
    "district struct<display_name:string, key:string, year:int, abbreviation:string>"
)

GAZETTEER = "address string, rank int, latitude double, longitude double"


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a DDL column list, without a Spark session."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(" ", 1)
            out.append((name.strip("`"), typ.strip()))
            start = i + 1
    return out


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list."""
    return [name for name, _ in split_ddl(ddl)]
