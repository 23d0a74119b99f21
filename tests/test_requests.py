"""Tests for parsing scoring requests. All request bodies, valid or malformed, are synthetic."""

import json

from fillrate.operators.requests import parse_requests

VALID_REQUEST = {
    "SO_Number": "S1",
    "Product": "Balm",
    "Pharmacy_Name": "C",
    "Quantity_Ordered": 3,
    "Unit_Price": 0,
}


def body(**overrides):
    return json.dumps(VALID_REQUEST | overrides)


def parse_request_bodies(build, bodies):
    return parse_requests(build.table("body STRING", *zip(bodies))).collect()


def test_values_are_decoded_and_not_trimmed(build):
    name = ' "Caf\N{LATIN SMALL LETTER E WITH ACUTE}" \N{PILL}\n'
    payload = body(
        SO_Number=" ", Product=name, Quantity_Ordered=" 1e2 ", Unit_Price=0.1, more=[{}]
    )
    assert tuple(parse_request_bodies(build, [f"\n {payload} \n"])[0]) == (
        True,
        None,
        " ",
        name,
        "C",
        100.0,
        0.1,
    )


def test_body_must_be_a_single_json_object(build):
    valid_body = body()
    bodies = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
    ]
    bodies += [
        valid_body + suffix for suffix in (" x", valid_body, "]", ",1", ",1]", ",")
    ]
    bodies += [body(Unit_Price=float("nan"))]
    assert [row.reject_reason for row in parse_request_bodies(build, bodies)] == [
        "malformed"
    ] * len(bodies)


def test_rejected_request_reports_first_invalid_field_and_nulls_all_values(build):
    cases = {
        "{}": "SO_Number",
        body(SO_Number=17, Product=""): "SO_Number",
        body(Product=""): "Product",
        body().replace("Product", "product"): "Product",
        body(Pharmacy_Name=["C"]): "Pharmacy_Name",
        body(Quantity_Ordered=0, Unit_Price=-1): "Quantity_Ordered",
        body(Quantity_Ordered=True): "Quantity_Ordered",
        body(Quantity_Ordered="2f"): "Quantity_Ordered",
        body(Quantity_Ordered=[2]): "Quantity_Ordered",
        body(Unit_Price=None): "Unit_Price",
        body(Unit_Price=-0.01): "Unit_Price",
        body(Unit_Price=77).replace("77", "1e999"): "Unit_Price",
    }
    assert [tuple(row) for row in parse_request_bodies(build, cases)] == [
        (False, reason, None, None, None, None, None) for reason in cases.values()
    ]
