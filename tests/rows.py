"""Input row factories and small edge-case tables.

All names, pages and malformed response bodies are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

BASE_TIME = datetime(2020, 4, 25)
SEARCH_URL = "https://fares.example/browse/QVH/anywhere/2020-07-01/2020-07-08"

EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    10_000.0,
    15_000.0,
    500_000.0,
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " Telore ",
    "TELORE",
    "Téloré",
    "Te\u0301lore\u0301",
    "Oﬁrrel",
    "Łumbrów",
    "Бреск",
    "NA",
    "#1",
    'Quote "and", comma',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "tab\t",
    "\U0001f6eb",
    "long" * 500,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2020-07-01",
    "2020-07-01T23:30:00+02:00",
    "2020-07-01T00:00:00.250",
    "2020-02-30T00:00:00",
    "2020-7-1T00:00:00",
    " 2020-07-01",
    "01.07.2020",
    "0000-01-01T00:00:00",
    "2020-06-01T00:00:00",
]
EDGE_CASE_ID_LISTS = [
    None,
    [],
    [None],
    [1, 2],
    [2, None],
    [9, 9],
    [-1],
    [0, 7],
    [2**62, 2**62],
    [99],
]


def make_timestamp(hours):
    return BASE_TIME + timedelta(hours=hours)


def make_fare(fare_id, **overrides):
    """Build a row for the `fares` or `enriched_fares` table."""
    return {
        "fare_id": fare_id,
        "min_price": 30_000.0,
        "direct": True,
        "quote_date": date(2020, 4, 20),
        "outbound_date": date(2020, 7, 1),
        "inbound_date": date(2020, 7, 8),
        "city_name": "Telore",
        "country": "Kirutho",
        "iata_code": "AAA",
        "carrier_departing": "Heroka Wings",
        "carrier_arriving": "Heroka Wings",
        "loaded_at": BASE_TIME,
        "distance_km": 1200.0,
    } | overrides


def make_quote(price=100.0, destination=10, out=(1,), back=(2,), **overrides):
    """Build an element of a response's `Quotes` array."""
    return {
        "QuoteId": 1,
        "MinPrice": price,
        "Direct": True,
        "QuoteDateTime": "2020-04-20T10:15:00",
        "OutboundLeg": _make_leg(out, 1, destination, "2020-07-01T00:00:00"),
        "InboundLeg": _make_leg(back, destination, 1, "2020-07-08T00:00:00"),
    } | overrides


def place(place_id=10, city="Téloré", country="Kirutho", iata_code="AAA"):
    return {
        "PlaceId": place_id,
        "IataCode": iata_code,
        "CityName": city,
        "CountryName": country,
    }


def body(*quotes, **overrides):
    carriers = [
        {"CarrierId": 1, "Name": "Heroka Wings"},
        {"CarrierId": 2, "Name": "Aérothil"},
    ]
    return json.dumps(
        {"Quotes": quotes, "Places": [place()], "Carriers": carriers} | overrides
    )


def make_response(response_id, body_text, **overrides):
    row = {
        "response_id": response_id,
        "fetched_at": make_timestamp(response_id),
        "url": SEARCH_URL,
    }
    return row | {"http_code": 200, "body": body_text} | overrides


def page(fetch_id, iata_code, heading, **overrides):
    return {
        "fetch_id": fetch_id,
        "fetched_at": make_timestamp(fetch_id),
        "url": f"https://distances.example/from-qvh/to-{iata_code}/",
        "http_code": 200,
        "html": f"<html><h1>Trips / 1 km</h1><h2>{heading}</h2><h2>Nearby / 9 km</h2></html>",
    } | overrides


def make_airport_distance(iata_code, distance_km, hours=0):
    return {
        "iata_code": iata_code,
        "distance_km": distance_km,
        "saved_at": make_timestamp(hours),
    }


def make_raw_quote(search_id, quote_id, **overrides):
    return {
        "search_id": search_id,
        "quote_id": quote_id,
        "min_price": 100.0,
        "direct": False,
        "quote_date_time": "2020-04-20T10:15:00",
        "outbound_carrier_ids": [1],
        "outbound_origin_id": 1,
        "outbound_destination_id": 10,
        "outbound_departure_date": "2020-07-01T00:00:00",
        "inbound_carrier_ids": [2],
        "inbound_origin_id": 10,
        "inbound_destination_id": 1,
        "inbound_departure_date": "2020-07-08T00:00:00",
    } | overrides


def make_priced_fares(count, seed=1):
    """Generate fares whose log price depends on distance, carrier, `direct` and lead time, plus noise."""
    rng = random.Random(seed)
    airport_distances = {
        "AAA": 600.0,
        "BBB": 1500.0,
        "CCC": 4200.0,
        "DDD": 12_000.0,
        "EEE": 15_800.0,
    }
    airport_countries = dict(
        zip(
            airport_distances,
            ["Kirutho", "Kirutho", "Île Zhavrou", "Pekaglin", "Hokrosin"],
        )
    )
    carrier_premiums = {
        "Heroka Wings": 0.0,
        "Aérothil": -0.4,
        "Velmorra Air": 0.7,
        "Rathihek Air": 0.2,
    }
    fares = []
    for fare_id in range(1, count + 1):
        iata_code = rng.choice(list(airport_distances))
        carrier = rng.choice(list(carrier_premiums))
        outbound_date = date(2020, 6, 20) + timedelta(rng.randrange(62))
        lead_days = rng.randrange(5, 180)
        direct = rng.random() < 0.5
        log_price = (
            6
            + 0.6 * math.log(airport_distances[iata_code])
            + carrier_premiums[carrier]
            - 0.2 * direct
        )
        log_price += 0.5 * (lead_days < 30) + rng.gauss(0, 0.1)
        fares.append(
            make_fare(
                fare_id,
                min_price=float(round(math.exp(log_price))),
                direct=direct,
                quote_date=outbound_date - timedelta(lead_days),
                outbound_date=outbound_date,
                inbound_date=outbound_date + timedelta(rng.choice([7, 14])),
                country=airport_countries[iata_code],
                iata_code=iata_code,
                carrier_departing=carrier,
                carrier_arriving=carrier,
                loaded_at=make_timestamp(rng.randrange(300)),
                distance_km=airport_distances[iata_code],
            )
        )
    return fares


def shuffle_countries(fares):
    """Return the fares with countries permuted, so that splits on country do not tie with splits on distance."""
    countries = random.Random(0).sample([row["country"] for row in fares], len(fares))
    return [row | {"country": country} for row, country in zip(fares, countries)]


def make_edge_case_tables():
    """Return every input table by name, populated with the edge cases its jobs must handle."""
    return {
        "fares": _make_edge_case_fares(),
        "enriched_fares": _make_edge_case_fares(),
        "fare_responses": _make_edge_case_responses(),
        "raw_quotes": _make_edge_case_raw_quotes(),
        "fare_csv_lines": _make_edge_case_csv_lines(),
        "distance_pages": _make_edge_case_pages(),
        "places": [
            dict(zip(("place_id", "iata_code", "city_name", "country_name"), row))
            for row in [
                (10, "AAA", "Téloré", "Kirutho"),
                (10, "AAA", "Téloré", "Kirutho"),
                (10, "AAB", None, "Aldor"),
                (10, None, "Téloré", "Kirutho"),
                (11, None, None, "Бреск"),
                (12, None, None, None),
            ]
        ],
        "carriers": [
            {"carrier_id": carrier_id, "carrier_name": name}
            for carrier_id, name in [
                (1, "heroka"),
                (1, "Heroka Wings"),
                (2, None),
                (5, None),
            ]
        ],
        "airport_distances": [
            make_airport_distance("AAA", 600.0),
            make_airport_distance("aaa", 0.1 + 0.2),
            make_airport_distance("BBB", math.nan, hours=900),
            make_airport_distance("CCC", 4200.0, hours=900),
            make_airport_distance("DDD", 0.0),
            make_airport_distance("FFF", math.inf),
            make_airport_distance(' "G"\n', None),
            make_airport_distance("", 1e21),
        ],
    }


def _make_leg(carrier_ids, origin, destination, departure_date):
    return {
        "CarrierIds": carrier_ids,
        "OriginId": origin,
        "DestinationId": destination,
        "DepartureDate": departure_date,
    }


def _make_edge_case_fares():
    string_columns = (
        "city_name",
        "country",
        "iata_code",
        "carrier_departing",
        "carrier_arriving",
    )
    cases = [
        {column: value}
        for column in ("min_price", "distance_km")
        for value in EDGE_CASE_NUMBERS
    ]
    cases += [{column: value} for column in string_columns for value in EDGE_CASE_NAMES]
    cases += [
        {column: None}
        for column in ("direct", "quote_date", "outbound_date", "inbound_date")
    ]
    cases += [
        {"iata_code": "aaa"},
        {"inbound_date": date(2020, 6, 1)},
        {"min_price": -900_000.0},
    ]
    cases += [dict.fromkeys(set(make_fare(0)) - {"fare_id", "loaded_at"})] * 2
    # Counts at and just above the frequency threshold; the carrier is frequent only before the country filter.
    cases += [{"country": "Fifty", "carrier_departing": "Borderline"}] * 50
    cases += [{"country": "Fifty-one", "carrier_departing": "Borderline"}] * 50
    cases += [{"country": "Fifty-one", "carrier_departing": None}]
    cases += [{"country": "", "carrier_departing": "Unpriced", "min_price": None}] * 51
    return make_priced_fares(400) + [
        make_fare(-index, **overrides) for index, overrides in enumerate(cases)
    ]


def _make_edge_case_responses():
    valid_body = body(make_quote())
    places_with_duplicates = [
        place(city=None),
        place(city="Later"),
        place(None),
        place(11, "Бреск", "Бреск"),
    ]
    carriers_with_duplicates = [
        {"CarrierId": 1},
        {"CarrierId": 1, "Name": "Heroka"},
        {"CarrierId": 3, "Name": ""},
    ]
    bodies = [
        body(*(make_quote(float(price)) for price in range(60))),
        body(*(make_quote(out=ids, back=ids) for ids in EDGE_CASE_ID_LISTS)),
        body(
            *(make_quote(QuoteDateTime=timestamp) for timestamp in EDGE_CASE_TIMESTAMPS)
        ),
        body(
            make_quote(),
            make_quote(destination=11),
            make_quote(destination=None),
            Places=places_with_duplicates,
        ),
        body(
            make_quote(None, InboundLeg=None, Extra={"a": [1]}),
            {},
            Carriers=carriers_with_duplicates,
        ),
        body(make_quote(7), Places=None, Carriers=[]),
        json.dumps(json.loads(valid_body), indent=2, ensure_ascii=False),
        body(),
        body(Quotes=None, Places=[place(13)]),
        valid_body.replace("Quotes", "quotes"),
        valid_body[:-1],
        valid_body[: valid_body.index('"Places"')],
        valid_body + " trailing",
        valid_body + "," + valid_body,
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        "<html>Back soon</html>",
        "null",
        "",
        None,
    ]
    rows = [
        make_response(
            index, body_text, url=SEARCH_URL.replace("07-08", f"07-{8 + index % 14:02}")
        )
        for index, body_text in enumerate(bodies)
    ]
    rows += [
        make_response(30, valid_body, http_code=429),
        make_response(31, valid_body, http_code=None),
    ]
    rows += [
        make_response(32, valid_body, url="elsewhere"),
        make_response(33, body(make_quote(1.5)), fetched_at=make_timestamp(0)),
    ]
    return rows + rows[:2] + rows[:1]


def _make_edge_case_raw_quotes():
    timestamp_columns = (
        "quote_date_time",
        "outbound_departure_date",
        "inbound_departure_date",
    )
    array_columns = ("outbound_carrier_ids", "inbound_carrier_ids")
    cases = [
        {column: value}
        for column in timestamp_columns
        for value in EDGE_CASE_TIMESTAMPS
    ]
    cases += [
        {column: value}
        for column in array_columns
        for value in [*EDGE_CASE_ID_LISTS, [1], [2]]
    ]
    cases += [{"min_price": value} for value in EDGE_CASE_NUMBERS]
    cases += [{"outbound_destination_id": value} for value in (None, 11, 12, 77)]
    cases += [{"inbound_destination_id": value} for value in (None, 3)]
    rows = [
        make_raw_quote(index // 5, index % 5, **overrides)
        for index, overrides in enumerate(cases)
    ]
    return rows + rows[::3]


def _make_edge_case_csv_lines():
    valid_line = (
        "12.5,True,2020-04-20,2020-07-01,2020-07-08,Telore,Kirutho,AAA,Heroka,Heroka"
    )
    fields = valid_line.split(",")
    field_variants = {
        0: [
            "",
            "NA",
            '"NaN"',
            "-3",
            '"4.0"',
            "1e3",
            " 1",
            ".5",
            "5.",
            "+1",
            "nan",
            "min_price",
        ],
        1: ["FALSE", "tRuE", "yes", "1", " true"],
        2: ["", "2020-02-30", "2020-7-1", "2020-07-01T00:00:00"],
        5: [
            '"a, ""b"""',
            '""',
            '""""',
            " padded ",
            'bare"quote',
            '"open',
            '"a"b',
            ' "a"',
            "a,b",
        ],
        9: ["", '"' + 'x""' * 5000 + '"', "back\\", '"unclosed'],
    }
    lines = ["header", "", " ", ",".join(fields[1:]), "," * 9, valid_line, valid_line]
    for index, values in field_variants.items():
        lines += [
            ",".join([*fields[:index], value, *fields[index + 1 :]]) for value in values
        ]
    return [
        {
            "line_id": line_number,
            "file_name": "a.csv",
            "line_number": line_number,
            "line_text": line,
        }
        for line_number, line in enumerate(lines, 1)
    ]


def _make_edge_case_pages():
    rows = [
        page(1, "aaa", "Far: 1 miles / 590 km"),
        page(2, "aaa", "<span class='a'>Far</span>: 1 miles /\n\t<b>610.5</b>\n km"),
        page(3, "bbb", "Far: 1 miles / 1500 km"),
        page(4, "bbb", "Slow down / 3 km", http_code=429),
        page(5, "ccc", "Far: 1 miles / 4100 km"),
        page(6, "ccc", "Far: 1 miles / 4250 km", fetched_at=make_timestamp(5)),
        page(7, "ddd", "Far: 1 miles / 12,000 km"),
        page(8, "eee", "Unknown", http_code=404),
        page(9, "fff", "a / 1 km b / 2 km"),
        page(10, "ggg", "air / 1 km: road / 2 km"),
        page(11, "hhh", "Far: 3 miles"),
        page(12, "iii", "", html='<H2 class="x" data-unit="/km">Far / 77 km</H2 >'),
        page(13, "jjj", "", html="<p>No heading / 5 km</p>"),
        page(14, "kkk", "", html=None),
        page(15, "iii", "", html=None, http_code=None),
        page(16, "AAA", "Far / 1 km"),
        page(17, "", "Far / 2 km"),
    ]
    return rows + rows[:3]
