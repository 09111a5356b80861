"""Extract the input and output tables of SQL text using only built-in string functions.

Comments and literals are masked, and the text is flattened into one fragment per pair of
parentheses. Each fragment can then be matched with plain regexes: inputs follow FROM, JOIN and the
commas of a FROM list, and the output follows INTO. No dialect's grammar is validated, so
`extract_sql_tables` does not report the targets of UPDATE and CREATE TABLE, and treats the target of
DELETE FROM as an input. `extract_statement_lineage` also handles UPDATE and CREATE TABLE.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.columns import (
    ColumnOrName,
    as_column,
    bracket_depth,
    first_matching_label,
    let,
    null_if_empty,
    make_struct,
)

MAX_NAME_PARTS = 3

# Placeholder for a parenthesised group that has been extracted.
_GROUP_PLACEHOLDER = "\x01"
# Replaces the parentheses around a table list until the groups at the same depth are extracted.
_OPEN_PAREN_MARKER = "\x02"

# Quantifiers are possessive (++ and *+) throughout to avoid backtracking and stack overflows on long inputs.
_NAME_CHAR = r"[\w$`\p{L}\p{M}\p{N}]"
_NAME = rf"{_NAME_CHAR}++(?:(?:\s*+\.++\s*+|-){_NAME_CHAR}++)*+"


def _keyword(*words: str) -> str:
    """Build a case-insensitive regex that matches any of the keywords, except inside an identifier."""
    alternatives = "|".join(words).replace(" ", r"\s++")
    identifier_continuation = rf"[\w$\p{{L}}\p{{M}}\p{{N}}.]|-\p{{L}}|(?:-\w++)++\."
    return rf"\b(?=(?i:{alternatives}))(?<![.$`])(?<!\w-)(?i:{alternatives})(?!{identifier_continuation})"


_COMMENT = r"--[^\r\n]*+|/\*.*?(?:\*/|\z)"
# Backslash handling varies by dialect: \' is treated as an escape only in the middle of a word.
_LITERAL = (
    r"'(?:[^'\\]++|\\\\|\\'(?=\w)|\\)*+'?|(?<![\w$])\$(?<tag>\w*)\$.*?\$\k<tag>\$"
)
_QUOTED_NAME = r'"[^"]*+"|`[^`]*+`'
_INNERMOST = rf"\(([^(){_OPEN_PAREN_MARKER}]*+)\)"

_FROM, _JOIN, _WITH, _AS = (_keyword(word) for word in ("from", "join", "with", "as"))
_QUERY = _keyword("select", "delete", "update")

# A FROM list ends at the next clause, set operation or statement.
_AFTER_FROM_LIST = _keyword(
    "where|(?:group|order|sort|cluster|distribute|connect) by|having|window|qualify|limit|for (?:update|share)",
    "union|intersect|except|minus|lateral view|on (?:conflict|duplicate)|returning",
    "set|values|select|insert|into|from",
)
_FROM_LIST = rf"{_FROM}((?:[^\w;]++|(?!{_AFTER_FROM_LIST})\w++)*+)"

# Parentheses in a table position only group tables, unless they contain a clause of their own.
_NO_CLAUSE = rf"(?:[^\w();]++|(?!{_AFTER_FROM_LIST}|{_keyword('with|table|delete|update')})\w++)*+"
_GROUPED_TABLES = rf"((?:[,(]|{_keyword('from|join')})\s*+)\(({_NO_CLAUSE})\)(?!\s*+\.)"

# An input followed by a parenthesised group is a table function. After INTO, the group is a column list.
_TABLE = (
    rf"\s*+(?:{_keyword('only', 'lateral')}\s*+)?+({_NAME})(?!\s*+{_GROUP_PLACEHOLDER})"
)
_INTO = (
    rf"{_keyword('into')}\s*+(?:{_keyword('(?:temp |temporary )?table')}\s++)?({_NAME})"
)

# WITH [RECURSIVE] name [(columns)] AS [[NOT] MATERIALIZED] (query), ...
_WITH_START = rf"{_WITH}\s*+(?:{_keyword('recursive')}\s*+)?+"
_DEFINITION = rf"{_NAME}\s*+{_GROUP_PLACEHOLDER}?\s*+{_AS}\s*+(?:{_keyword('(?:not )?materialized')}\s*+)?{_GROUP_PLACEHOLDER}?"
_DEFINITIONS = rf"{_WITH_START}({_DEFINITION}(?:\s*+,\s*+{_DEFINITION})*+)"

# WITH introduces CTEs only where a query can start; elsewhere it is WITH TIME ZONE or similar.
_QUERY_START = rf"(?:\A|;|{_AS}|{_INTO}\s*+{_GROUP_PLACEHOLDER}?)\s*+"
_NAME_WITHOUT_AS = (
    rf"{_QUERY_START}{_WITH_START}(?:{_DEFINITION}\s*+,\s*+)*+(?!{_DEFINITION}){_NAME}"
)

# (pattern, replacement) pairs that normalise other write statements to INTO and FROM syntax.
_TABLE_KINDS = "or replace|global|local|temp|temporary|unlogged|external|transient|materialized|secure|recursive"
_ALIAS = rf"(?:\s++{_NAME}){{0,2}}?"
_REWRITE_RULES = (
    (
        rf"{_keyword('insert overwrite')}(?!\s++{_keyword('into|(?:local )?directory')})",
        "insert into",
    ),
    (
        _keyword(f"create (?:(?:{_TABLE_KINDS}) )*+(?:table|view)(?: if not exists)?"),
        "create into",
    ),
    (
        rf"{_keyword('merge(?: into)?')}\s*+({_NAME}){_ALIAS}\s++{_keyword('using')}",
        "merge into $1 from",
    ),
    (
        rf"(\A|\))\s*+{_keyword('update(?: only)?')}(?!\s++{_keyword('set')})",
        "$1 update into",
    ),
)


def extract_sql_tables(
    sql: ColumnOrName, default_schema: Column | None = None
) -> Column:
    """Return a struct of the SQL's distinct `inputs` and `outputs`, or an `error` and no tables.

    Names are returned as written, minus backticks, and unqualified names get the default schema.
    CTE names are excluded.
    """
    return let(
        _mask_sql(as_column(sql)),
        lambda masked_sql: _extract_tables(masked_sql, default_schema),
    )


def extract_statement_lineage(
    sql: ColumnOrName, default_schema: Column | None = None
) -> Column:
    """Return one `extract_sql_tables` struct per write statement, linking its inputs to its outputs.

    Besides INTO, this recognises INSERT OVERWRITE, CREATE TABLE or VIEW ... AS, MERGE ... USING and
    UPDATE. CTE names and errors are scoped to their own statement.
    """

    def apply_rewrite_rules(statement: Column) -> Column:
        for pattern, replacement in _REWRITE_RULES:
            statement = F.regexp_replace(statement, pattern, replacement)
        return statement

    statements = F.transform(
        F.split(_mask_sql(as_column(sql)), ";"), apply_rewrite_rules
    )
    write_statements = F.filter(statements, lambda statement: statement.rlike(_INTO))
    return F.transform(
        write_statements, lambda statement: _extract_tables(statement, default_schema)
    )


def _extract_tables(masked_sql: Column, default_schema: Column | None) -> Column:
    schema = null_if_empty(F.lit("") if default_schema is None else default_schema)

    def parse_references(flat_sql: Column) -> Column:
        cte_definitions = F.array_join(_extract_matches(flat_sql, _DEFINITIONS), ",")
        cte_names = _unmask_names(
            _extract_matches(cte_definitions, rf"(?:\A|,)\s*+({_NAME})")
        )
        from_lists = F.concat_ws(
            ";,", F.lit(""), _extract_matches(flat_sql, _FROM_LIST)
        )
        inputs = F.concat(
            _extract_matches(from_lists, f",{_TABLE}"),
            _extract_matches(flat_sql, _JOIN + _TABLE),
        )
        return make_struct(
            inputs=_unmask_names(inputs),
            outputs=_unmask_names(_extract_matches(flat_sql, _INTO)),
            defined=cte_names,
            name_without_as=flat_sql.rlike("(?i)with")
            & flat_sql.rlike(_NAME_WITHOUT_AS),
        )

    def build_result(parsed: Column) -> Column:
        has_too_many_parts = F.exists(
            F.concat(parsed["inputs"], parsed["outputs"]),
            lambda name: F.size(F.split(name, r"\.")) > MAX_NAME_PARTS,
        )
        error = first_matching_label(
            [
                ("no_text", masked_sql.isNull()),
                ("with_name_without_as", parsed["name_without_as"]),
                ("too_many_name_parts", has_too_many_parts),
            ]
        )

        def qualify_name(name: Column) -> Column:
            is_table = ~F.array_contains(parsed["defined"], name)
            return F.when(name.contains("."), name).when(
                is_table, F.concat_ws(".", schema, name)
            )

        def resolve_tables(field_name: str, error: Column) -> Column:
            names = F.array_distinct(
                F.array_compact(F.transform(parsed[field_name], qualify_name))
            )
            return F.when(error.isNull(), names).otherwise(F.array())

        return let(
            error,
            lambda error: make_struct(
                inputs=resolve_tables("inputs", error),
                outputs=resolve_tables("outputs", error),
                error=error,
            ),
        )

    return let(let(_flatten_subqueries(masked_sql), parse_references), build_result)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def _mask_sql(sql: Column) -> Column:
    """Mask comments, literals and IS DISTINCT FROM, and hex-encode quoted identifiers inside backticks."""

    def mask_token(token: Column) -> Column:
        hex_name = F.hex(
            F.when(token.startswith("`"), F.btrim(token, F.lit("`"))).otherwise(token)
        )
        return (
            F.when(token.rlike(r'\A["`]'), F.concat(F.lit(" `"), hex_name, F.lit("` ")))
            .when(token.rlike(r"\A(?:--|/\*)"), " ")
            .when(token.rlike(r"\A(?:'|\$.)"), "''")
            .otherwise(token)
        )

    tokens = _extract_matches(
        sql, rf"""(?s)([^-/'$"`]++|{_COMMENT}|{_LITERAL}|{_QUOTED_NAME}|[^"`])"""
    )
    # Spaces separate a quoted identifier from adjacent keywords, but must not split it at a doubled quote.
    masked_sql = F.replace(
        F.array_join(F.transform(tokens, mask_token), ""), F.lit("`  `"), F.lit("``")
    )
    # Treat brackets as parentheses so that commas in an array are not read as FROM list separators.
    masked_sql = F.replace(
        F.replace(masked_sql, F.lit("["), F.lit("(")), F.lit("]"), F.lit(")")
    )
    return F.regexp_replace(masked_sql, _keyword("is (?:not )?distinct from"), "=")


def _flatten_subqueries(masked_sql: Column) -> Column:
    """Replace each subquery with a placeholder and append it as a separate statement."""

    def to_statement(group: Column) -> Column:
        # Other groups are lists or function arguments, where FROM does not reference a table.
        return F.when(group.rlike(f"{_QUERY}|{_keyword('into')}"), group).when(
            group.rlike(_JOIN), F.concat(F.lit("from "), group)
        )

    def flatten_one_level(acc: Column, _: Column) -> Column:
        def extract_innermost_groups(outer_sql: Column) -> Column:
            subqueries = F.array_compact(
                F.transform(_extract_matches(outer_sql, _INNERMOST), to_statement)
            )
            outer_sql = F.replace(
                F.regexp_replace(outer_sql, _INNERMOST, _GROUP_PLACEHOLDER),
                F.lit(_OPEN_PAREN_MARKER),
                F.lit(" "),
            )
            return make_struct(rest=outer_sql, cut=F.concat(acc["cut"], subqueries))

        return let(
            F.regexp_replace(
                acc["rest"],
                _GROUPED_TABLES,
                f"$1{_OPEN_PAREN_MARKER}$2{_OPEN_PAREN_MARKER}",
            ),
            extract_innermost_groups,
        )

    return F.aggregate(
        F.array_repeat(F.lit(True), bracket_depth(masked_sql, "(", ")")),
        make_struct(rest=masked_sql, cut=F.array().cast("array<string>")),
        flatten_one_level,
        lambda acc: F.concat_ws(";", acc["rest"], acc["cut"]),
    )


def _unmask_names(names: Column) -> Column:
    """Decode the quoted identifiers that `_mask_sql` hex-encoded and drop their backticks."""

    def decode_part(part: Column, index: Column) -> Column:
        unquoted = F.regexp_replace(part, r"\s+", "")
        return F.when(index % 2 == 1, F.unhex(part).cast("string")).otherwise(unquoted)

    return F.transform(
        names,
        lambda name: F.array_join(F.transform(F.split(name, "`"), decode_part), ""),
    )
