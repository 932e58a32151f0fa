"""Field access and field rules for JSON call bodies.

Bodies are parsed once into a VARIANT, which keeps what plain string
extraction loses: whether a key is absent or explicitly null, and whether a
value is a JSON number, string or boolean. Every rule below is a JVM-side
column expression, so validation stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ends in \z, as $ would also match before a final line feed.
DIGITS = r"^[0-9]+\z"
INT_MAX = 2_147_483_647
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_body(body: Column) -> Column:
    """VARIANT of the body text, null when the text is not one valid JSON value.

    The parser ignores what follows the first value. So the text is read as the only element of an
    array and as the value of a key: no text but a single value fits both."""
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(element.isNotNull(), F.variant_get(named, "$.body", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The value under key `name` as a VARIANT; SQL null when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def with_fields(df: DataFrame, names: list[str] | tuple[str, ...], v: str = "v") -> DataFrame:
    """Extract body fields once, in staged projections, for the rules to share.

    Per field `n` it adds `_f_n` (the VARIANT, null when absent), `_t_n`
    (its JSON type: 'BIGINT', 'STRING', 'BOOLEAN', 'VOID' for JSON null,
    'DECIMAL(..)', 'OBJECT<..>', ...), and the typed readings `_s_n`
    (string), `_i_n` (integer or digit string), `_b_n` (boolean), `_d_n`
    (a YYYY-MM-DD string naming a real day) and `_n_n` (JSON null). Keeping
    the stages as separate projections lets each extraction run once per
    row; each stage is one SQL projection.
    """
    names = list(dict.fromkeys(names))
    df = df.selectExpr(
        "*", f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false) AS _obj",
        *[f"variant_get({v}, '$.{n}', 'variant') AS _f_{n}" for n in names],
    )
    if not names:
        return df
    df = df.selectExpr("*", *[f"schema_of_variant(_f_{n}) AS _t_{n}" for n in names])
    df = df.selectExpr("*", *[
        f"CASE WHEN _t_{n} = 'STRING' THEN variant_get(_f_{n}, '$', 'string') END AS _s_{n}" for n in names
    ])
    exprs = []
    for n in names:
        exprs += [
            f"CASE WHEN _t_{n} = 'BIGINT' THEN variant_get(_f_{n}, '$', 'bigint') "
            f"WHEN _s_{n} RLIKE r'{DIGITS}' THEN try_cast(_s_{n} AS BIGINT) END AS _i_{n}",
            f"CASE WHEN _t_{n} = 'BOOLEAN' THEN variant_get(_f_{n}, '$', 'boolean') END AS _b_{n}",
            f"CASE WHEN _s_{n} RLIKE r'{DATE_FORM}' THEN try_to_date(_s_{n}, 'yyyy-MM-dd') END AS _d_{n}",
            f"coalesce(_t_{n} = 'VOID', false) AS _n_{n}",
        ]
    return df.selectExpr("*", *exprs)


def present(name: str) -> Column:
    return F.col(f"_f_{name}").isNotNull()


def text(name: str, empty_as_null: bool = False) -> Column:
    value = F.col(f"_s_{name}")
    return F.nullif(value, F.lit("")) if empty_as_null else value


def id_of(name: str) -> Column:
    return F.col(f"_i_{name}")


def well_formed_id(name: str) -> Column:
    """Id of a JSON integer above 0 or of a digit string, else null."""
    return F.when((F.col(f"_t_{name}") == "STRING") | (id_of(name) > 0), id_of(name))


def date_of(name: str) -> Column:
    return F.col(f"_d_{name}")


def bool_of(name: str) -> Column:
    return F.col(f"_b_{name}")


def body_is_object() -> Column:
    return F.col("_obj")


@dataclass(frozen=True)
class Rule:
    """How one body field of a route is checked.

    kind: 'text', 'id' (integer or digit string above 0), 'count' (same),
    'enum', 'date' (YYYY-MM-DD naming a real day) or 'bool'.
    absent_ok / null_ok / empty_ok: whether a missing key, a JSON null or an
    empty string is acceptable (each then means "no value").
    """

    name: str
    kind: str
    absent_ok: bool = False
    null_ok: bool = False
    empty_ok: bool = False
    max_len: int | None = None
    values: tuple[str, ...] = ()


def _required_text(name: str, max_len: int) -> Rule:
    return Rule(name, "text", max_len=max_len)


def _optional_date(name: str) -> Rule:
    return Rule(name, "date", absent_ok=True, null_ok=True, empty_ok=True)


URGENCIES = ("low", "medium", "high", "emergency")
RESPONSES = ("accepted", "declined")

ROUTE_RULES: dict[str, tuple[Rule, ...]] = {
    "POST /api/auth/signup/donor": (
        _required_text("full_name", 120),
        _required_text("email", 150),
        _required_text("password_hash", 255),
        _required_text("phone", 20),
        Rule("blood_group_id", "id"),
        Rule("location_id", "id"),
        _optional_date("date_of_birth"),
        _optional_date("last_donation_date"),
    ),
    "POST /api/auth/signup/hospital": (
        _required_text("name", 150),
        _required_text("email", 150),
        _required_text("password_hash", 255),
        _required_text("contact_phone", 20),
        Rule("location_id", "id"),
    ),
    "POST /api/blood-requests": (
        Rule("blood_group_id", "id"),
        Rule("units_needed", "count"),
        Rule("urgency", "enum", absent_ok=True, null_ok=True, empty_ok=True, values=URGENCIES),
        _optional_date("needed_by"),
    ),
    "PATCH /api/donors/me": (
        Rule("location_id", "id", absent_ok=True),
        Rule("phone", "text", absent_ok=True, empty_ok=True, max_len=20),
        Rule("is_available", "bool", absent_ok=True),
        _optional_date("last_donation_date"),
    ),
    "POST /api/matches": (
        Rule("request_id", "id"),
        Rule("donor_id", "id"),
    ),
    "PATCH /api/matches/{id}/respond": (
        Rule("status", "enum", values=RESPONSES),
    ),
    "POST /api/donations": (
        Rule("donor_id", "id"),
        Rule("request_id", "id", absent_ok=True, null_ok=True),
        Rule("units_donated", "count"),
        _optional_date("donation_date"),
    ),
}


def _sql_bool(value: bool) -> str:
    return "true" if value else "false"


def rule_sql(rule: Rule) -> str:
    """SQL condition: the extracted field (see `with_fields`) breaks `rule`."""
    n = rule.name
    if rule.kind == "text":
        bad = f"(_t_{n} <> 'STRING' OR length(_s_{n}) > {rule.max_len})"
    elif rule.kind == "id":
        bad = f"(_i_{n} IS NULL OR _i_{n} <= 0)"
    elif rule.kind == "count":
        bad = f"(_i_{n} IS NULL OR _i_{n} <= 0 OR _i_{n} > {INT_MAX})"
    elif rule.kind == "enum":
        allowed = ", ".join(f"'{x}'" for x in rule.values)
        bad = f"(_t_{n} <> 'STRING' OR _s_{n} NOT IN ({allowed}))"
    elif rule.kind == "date":
        bad = f"(_d_{n} IS NULL)"
    elif rule.kind == "bool":
        bad = f"(_t_{n} <> 'BOOLEAN')"
    else:
        raise ValueError(rule.kind)
    return (
        f"coalesce(CASE WHEN _f_{n} IS NULL THEN {_sql_bool(not rule.absent_ok)} "
        f"WHEN _n_{n} THEN {_sql_bool(not rule.null_ok)} "
        f"WHEN _s_{n} = '' THEN {_sql_bool(not rule.empty_ok)} "
        f"ELSE {bad} END, true)"
    )


def breaks_rule(rule: Rule) -> Column:
    """True when the extracted field (see `with_fields`) breaks `rule`."""
    return F.expr(rule_sql(rule))


def rule_fields(route: str) -> list[str]:
    return [r.name for r in ROUTE_RULES[route]]


def bad_fields(route: str) -> Column:
    """Array of the names of the fields that break `route`'s rules (body extracted by `with_fields`)."""
    items = ", ".join(f"CASE WHEN {rule_sql(r)} THEN '{r.name}' END" for r in ROUTE_RULES[route])
    return F.expr(f"array_compact(array({items}))")
