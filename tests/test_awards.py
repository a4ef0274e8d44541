"""Tests for award flight extraction, using synthetic pages and extractor replies."""

from __future__ import annotations

from fareloom import schemas
from fareloom.operators import award_pages, awards
from fareloom.plans import award_search, award_search_sql
from tests.comparing import run_sql
from tests.rows import make_df, make_search, values, write_inputs

FLIGHTS = [
    ("08:30", "14:45", 6.25, 1, 12_500, "ZQ 12 / ZQ 345"),
    ("21:00", "23:00", 2.0, 0, 7_500, "ZQ 9"),
]

HTML_LAYOUTS = [
    """<table><tr><th>Leaves</th><th>Lands</th></tr>
    <tr class="odd"><td>08:30</td><td>14:45</td><td>6.25 hours</td><td>1</td><td>12500 mi</td>
    <td>ZQ 12 / ZQ 345</td></tr>
    <tr class="even"><td>21:00</td><td>23:00</td><td>2.0 hours</td><td>0</td><td>7500 mi</td>
    <td>ZQ 9</td></tr></table>""",
    """<div class="results"><div id="r1" class="result wide"><div>12,500&nbsp;miles</div>
    <div>ZQ 12 / ZQ 345</div><div class="when"><b>08:30</b> - <b>14:45</b></div>
    <div>6h 15m</div><div>1 stop</div></div>
    <div id="r2" class="result"><div>7.5K miles</div><div>ZQ 9</div>
    <div class="when"><b>21:00</b> - <b>23:00</b></div>
    <div>2h</div><div>Nonstop</div></div></div>""",
    """<SCRIPT>show('<P>01:00 02:00 1 h 5 miles</P>')</SCRIPT><!-- <P>03:00 04:00 1 h</P> -->
    <P>ZQ 12 / ZQ 345 leaves at 08:30 and lands at 14:45 after 6 hr 15 min and 1 connection,
    for 12500 points.</P><P>ZQ 9 flies direct from 21:00 to 23:00 in 120 min for 7500 points.</P>
    <P>Call us from 09:00 to 17:00.</P>""",
]


def make_pages_df(*pages: str):
    rows = [
        make_search(fetch_id=fetch_id, html=html) for fetch_id, html in enumerate(pages)
    ]
    return make_df(rows + rows, schemas.AWARD_PAGES_SCHEMA)


def test_extracts_flights_from_each_layout():
    flights_df = award_pages.extract_flights(make_pages_df(*HTML_LAYOUTS))
    assert values(
        flights_df, "fetch_id", "offer_seq", *schemas.AWARD_FLIGHT_SCHEMA.names
    ) == [
        (fetch_id, offer_seq, *flight)
        for fetch_id in range(len(HTML_LAYOUTS))
        for offer_seq, flight in enumerate(FLIGHTS)
    ]


def test_placeholders_parse_as_null_and_long_pages_are_not_truncated():
    html = (
        "<p>filler 1</p>" * 20_000
        + "<li>– → 06:10, – h, 2 stops, 900 miles, zq 1/zq 2</li>"
    )
    flights_df = award_pages.extract_flights(make_pages_df(html))
    [flight] = values(flights_df, *schemas.AWARD_FLIGHT_SCHEMA.names)
    assert flight == (None, "06:10", None, 2, 900, "zq 1/zq 2")


COMPLETE_FLIGHT_HTML = "<li>ZQ 1, 08:00 to 10:00, 2h, nonstop, 9,000 miles</li>"


def test_long_cell_without_digits_is_not_truncated():
    cell = "Nonstop " + "with a view of the sea " * 20
    flights_df = award_pages.extract_flights(
        make_pages_df(f"<tr><td>ZQ 9</td><td>{cell}</td><td>7500 mi</td></tr>")
    )
    assert values(flights_df, "num_stops") == [0]


def test_keeps_partial_flights_with_complete_sibling():
    html = f"<ul><li>ZQ 9, 7,500 miles</li>{COMPLETE_FLIGHT_HTML}<li>Nonstop</li></ul>"
    actual = values(
        award_pages.extract_flights(make_pages_df(html)),
        "offer_seq",
        "miles_cost",
        "num_stops",
    )
    assert actual == [(0, 7_500, None), (1, 9_000, 0), (2, None, 0)]


def test_extracts_each_flight_once_from_mixed_layout_page():
    table = "<table><tr><td>ZQ 3</td><td>500 mi</td></tr></table>"
    items = COMPLETE_FLIGHT_HTML + COMPLETE_FLIGHT_HTML.replace("ZQ 1", "ZQ 2")
    html = f"<div><div><ul>{items}</ul></div>{table}</div><b>Open 24 h</b>"
    flights_df = award_pages.extract_flights(make_pages_df(html))
    assert values(flights_df, "offer_seq", "flight_numbers", "duration_hrs") == [
        (0, "ZQ 1", 2.0),
        (1, "ZQ 2", 2.0),
        (2, "ZQ 3", None),
    ]


def make_html_cells(tag: str, *texts: str) -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def test_handles_nested_lists_menus_and_unclosed_tags():
    def make_flight(number: int) -> str:
        return make_html_cells(
            "div", f"ZQ {number}", "08:00", "10:00", "2h", "Nonstop", f"{number} miles"
        )

    menu = make_html_cells("li", "Earn 500 miles", "Direct booking", "Open 24 hours")
    segments = make_html_cells(
        "div", "ZQ 1 08:00 to 10:00", "ZQ 2 11:00 to 13:00", "4 miles"
    )
    miles_by_layout = {
        make_html_cells("div", make_flight(1), make_flight(2)): [1, 2],
        make_html_cells(
            "div",
            *[
                make_html_cells("div", make_flight(n), make_flight(n + 1))
                for n in (1, 3, 5)
            ],
        ): [*range(1, 7)],
        make_html_cells("ul", menu, COMPLETE_FLIGHT_HTML): [9_000],
        make_html_cells("nav", make_html_cells("ul", menu)): [],
        make_html_cells(
            "ul", make_html_cells("li", "Nonstop, 7,500 miles", "1 stop, 9,500 miles")
        ): [7_500, 9_500],
        make_html_cells(
            "div",
            make_html_cells("div", "Nonstop", "7 miles"),
            make_html_cells("div", "1 stop", "8 miles"),
        ): [7, 8],
        make_html_cells("p", "Earn 500 miles on all direct bookings"): [],
        make_html_cells("div", segments, segments): [4, 4],
        "</div><UL><LI>ZQ 1, 5 miles<LI>ZQ 2, 2h, nonstop</UL>Earn 500 miles": [
            5,
            None,
        ],
    }
    flights_df = award_pages.extract_flights(make_pages_df(*miles_by_layout))
    actual = values(flights_df, "fetch_id", "offer_seq", "miles_cost")
    for page_index, expected in enumerate(miles_by_layout.values()):
        assert [
            miles for fetch_id, _, miles in actual if fetch_id == page_index
        ] == expected


def test_writes_rejected_blocks_with_reason(spark, tmp_path, outputs):
    html = f"{COMPLETE_FLIGHT_HTML}<li>Desk: 09:00 to 17:00</li><p>Earn 500 miles today</p>"
    data_dir = write_inputs(
        tmp_path / "in", award_pages=[make_search(fetch_id=1, html=html)]
    )
    assert (
        award_search.award_page_extraction(spark, data_dir, outputs.folder).count() == 1
    )
    assert values(outputs.read("refused_page_blocks")) == [
        (1, "Desk: 09:00 to 17:00", "only_clock_times"),
        (1, "Earn 500 miles today", "no_flight_layout"),
    ]


def test_extraction_agrees_with_external_extractor(spark, sample_dir):
    extracted = award_search.award_page_extraction(spark, sample_dir).toArrow()
    query = f"""
        SELECT (SELECT avg(reply_agrees::INT) FROM found) AS agreement,
               (SELECT count(*) FROM found ANTI JOIN award_replies USING (fetch_id)) AS unanswered,
               avg(EXISTS (FROM found f WHERE f.fetch_id = r.fetch_id
                           AND f.departure_time = r.departure_time
                           AND f.miles_cost = r.miles_cost)::INT) AS recall
        FROM ({award_search_sql.EXPLODE_OFFER_JSON}) r
        WHERE departure_time IS NOT NULL AND miles_cost IS NOT NULL
    """
    [metrics] = run_sql(query, sample_dir, found=extracted).to_pylist()
    assert (
        metrics["recall"] > 0.99
        and metrics["agreement"] > 0.95
        and metrics["unanswered"] > 0
    )


def test_reply_fields_with_wrong_json_type_are_null():
    text = """```json
    [7, "{}", {"miles_cost": "12,500", "duration_hrs": 5, "num_stops": 1.0, "departure_time": 830},
     {"miles_cost": 1, "miles_cost": 2, "flight_numbers": "Z\\u00c9 \\"1\\""}]```"""
    replies_df = make_df(
        [{"fetch_id": 1, "reply_text": text}] * 2, schemas.AWARD_REPLIES_SCHEMA
    )
    assert values(awards.explode_offer_json(replies_df)) == [
        (1, 2, None, None, 5.0, None, None, None),
        (1, 3, None, None, None, None, 2, 'ZÉ "1"'),
    ]


def test_only_non_array_replies_are_malformed():
    texts = [
        "[]",
        "```\n[1]\n```",
        None,
        "Nothing.",
        "[] Done.",
        "[{'a': 1}]",
        '{"flights": []}',
    ]
    rows = [
        {"fetch_id": fetch_id, "reply_text": text}
        for fetch_id, text in enumerate(texts)
    ]
    malformed_df = awards.find_malformed_replies(
        make_df(rows + rows, schemas.AWARD_REPLIES_SCHEMA)
    )
    assert values(malformed_df, "fetch_id") == [2, 3, 4, 5, 6]
