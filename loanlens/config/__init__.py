"""Shipped rule sets: the silver cleaning rules of the six credit feeds."""

from __future__ import annotations

import json
from importlib import resources

from loanlens.operators.cleaning import CleanRules

FEEDS = (
    "pos_cash_balance",
    "bureau",
    "bureau_balance",
    "credit_card_balance",
    "installments_payments",
    "previous_application",
)


def shipped_rules_text() -> str:
    """The rule file shipped with the package, as JSON text."""
    return resources.files(__package__).joinpath("silver_rules.json").read_text()


def silver_rules(bronze_root: str = "", silver_root: str = "") -> dict[str, CleanRules]:
    """Shipped rules per feed, with input and output folders filled in."""
    out = {}
    for obj in json.loads(shipped_rules_text()):
        name = obj["source_name"]
        obj = dict(obj)
        if bronze_root:
            obj["input_path"] = f"{bronze_root.rstrip('/')}/{name}"
        if silver_root:
            obj["output_path"] = f"{silver_root.rstrip('/')}/{name}"
        out[name] = CleanRules.from_obj(obj)
    return out


def rule_file_text(bronze_root: str, silver_root: str) -> str:
    """A complete rule file (with paths) for the shipped rules."""
    objs = []
    for name, rules in silver_rules(bronze_root, silver_root).items():
        objs.append(
            {
                "source_name": name,
                "input_path": rules.input_path,
                "output_path": rules.output_path,
                "rename_columns": dict(rules.rename_columns),
                "cast_columns": dict(rules.cast_columns),
                "drop_nulls": list(rules.drop_nulls),
            }
        )
    return json.dumps(objs, indent=2)


NUMBER_TEXT = "number text"


def declared_columns(source_name: str) -> dict[str, str]:
    """Declared columns and types of a feed.

    ``number text`` is an amount that arrives as free text: bronze keeps the
    text, and silver makes it a double where it is a plain decimal number.
    """
    return json.loads(resources.files(__package__).joinpath("feed_schemas.json").read_text())[source_name]


def landing_schemas() -> dict[str, str]:
    """The schema in which each feed lands in bronze."""
    types = {name: declared_columns(name) for name in FEEDS}
    return {name: ", ".join(f"`{c}` {'string' if t == NUMBER_TEXT else t}" for c, t in columns.items()) for name, columns in types.items()}
