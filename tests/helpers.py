"""Builders for small hand-made inputs in the layout of the prepared event log."""

from __future__ import annotations

from offerlens.sources import schemas

OFFER = "o1"
ACCOUNT = "a1"

_KIND = {"R": "offer received", "V": "offer viewed", "C": "offer completed", "P": "transaction"}


def events(spark, spec, account=ACCOUNT, offer=OFFER, amount=1.0, start_id=1):
    """Prepared events from a compact spec such as "R0 V1 C2.5 P3".

    Each token is a kind letter and a day; ids follow the token order.
    """
    rows = []
    for i, token in enumerate(spec.split()):
        kind, day = token[0], float(token[1:])
        rows.append(
            (
                start_id + i,
                account,
                _KIND[kind],
                day,
                None if kind == "P" else offer,
                amount if kind == "P" else None,
                None,
                None,
            )
        )
    return spark.createDataFrame(rows, schemas.PREPARED_EVENTS)


def offers(spark, durations: dict[str, float]):
    rows = [(o, "bogo", d, 5, 5, 1, 1, 1, 1) for o, d in durations.items()]
    return spark.createDataFrame(
        rows,
        "offer_id string, offer_type string, duration double, min_value bigint, discount_value bigint, "
        "web_channel int, mobile_channel int, email_channel int, social_channel int",
    )
