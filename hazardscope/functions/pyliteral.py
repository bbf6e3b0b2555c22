"""Decode Python-literal dict text (as written by ``repr``) into typed columns.

Landed event properties are the text of a Python dict: strings in either quote
style with Python escapes (``\\xa0``, ``\\'``), and bare ``None``, ``True``,
``False`` and ``nan``.  Spark's JSON reader accepts single-quoted strings and,
with ``allowBackslashEscapingAnyCharacter``, the ``\\'`` escape, so only two
things need rewriting, both with built-in expressions:

1. ``\\xHH`` escapes become ``\\u00HH`` (they occur only inside strings, so
   one replacement over the whole text is safe);
2. outside strings, bare words become their JSON spelling (``null``,
   ``true``, ``false``, ``NaN``) and tuples become lists.  For that the text
   is split into tokens (quoted strings, bare words, runs of anything else)
   and only tokens outside strings are rewritten; strings pass through
   untouched.

The JSON reader treats a document cut short as closed, so a structural check
on the same tokens (every quote closes, brackets balance, the text is one
``{...}``) flags truncated text.  Everything runs in the JVM inside tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Tokens of a Python literal: quoted strings (possessive, so long texts do not
# recurse), bare words, single stray quotes, and runs of anything else.
TOKEN_PATTERN = (
    r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[A-Za-z_][A-Za-z0-9_]*+|['"]|[^'"A-Za-z_]++"""
)

# Bare Python words and their JSON spelling.
BARE_WORDS = {"None": "null", "True": "true", "False": "false", "nan": "NaN", "inf": "Infinity"}

# A \xHH escape at an unescaped backslash; group 1 keeps preceding escaped backslashes.
HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"

# Texts without a match need no look at the pattern below.
MAYBE_CODE_POINT = r"\\[U0-7]"

# \\UHHHHHHHH and octal escapes, which JSON lacks; the look-behind skips escaped backslashes.
CODE_POINT_ESCAPE = r"(?<=(?<!\\)(?:\\\\){0,40})\\(?:U[0-9a-fA-F]{8}|[0-7]{1,3})"

CORRUPT = "_corrupt_record"

# Dicts within dicts that a text may have.
DEEPEST_DICT = 8

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_escapes_to_unicode(text) -> Column:
    return F.regexp_replace(_col(text), HEX_ESCAPE, "$1\\\\u00$2")


def code_points_to_text(text) -> Column:
    """Write out the characters of escapes that give a code point in eight hex or up to three octal digits."""
    text = _col(text)

    def character(escape: Column) -> Column:
        digits = F.when(escape.startswith("\\U"), F.substring(escape, 3, 8)).otherwise(
            F.conv(F.substring(escape, 2, 3), 8, 16))
        plain = F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
        # Quotes, backslashes and control characters keep an escape that JSON knows.
        return F.when(plain.rlike(r"[\x00-\x1F'\"\\\\]"), F.concat(F.lit("\\u"), F.lpad(digits, 4, "0"))).otherwise(plain)

    escapes = F.regexp_extract_all(text, F.lit(CODE_POINT_ESCAPE), 0)
    between = F.split(text, CODE_POINT_ESCAPE, -1)
    joined = F.array_join(F.zip_with(between, escapes, lambda part, escape: F.concat(
        part, F.when(escape.isNull(), F.lit("")).otherwise(character(escape)))), "")
    return F.when(text.rlike(MAYBE_CODE_POINT), joined).otherwise(text)


def text_tokens(text) -> Column:
    """Tokens of a literal text whose escapes JSON knows."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def literal_tokens(text) -> Column:
    """Tokens of the literal text, after rewriting the escapes that JSON lacks."""
    return text_tokens(code_points_to_text(hex_escapes_to_unicode(text)))


def _outside_strings(tok: Column) -> Column:
    """Punctuation outside strings: tuple brackets become list brackets and the
    trailing comma of a one-element tuple is dropped."""
    return F.regexp_replace(F.translate(tok, "()", "[]"), r",(\s*[\]}])", "$1")


def _bare_word(tok: Column) -> Column:
    word = None
    for py, js in BARE_WORDS.items():
        word = F.when(tok == py, F.lit(js)) if word is None else word.when(tok == py, F.lit(js))
    quoted = tok.startswith("'") | tok.startswith('"')
    return F.coalesce(word, F.when(quoted, tok).otherwise(_outside_strings(tok)))


def tokens_to_json(tokens) -> Column:
    """JSON text from literal tokens: bare words mapped, tuples written as
    lists, strings kept."""
    return F.array_join(F.transform(_col(tokens), _bare_word), "")


def literal_to_json(text) -> Column:
    """JSON text for a Python-literal text (null stays null)."""
    return tokens_to_json(literal_tokens(text))


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def well_formed_tokens(tokens) -> Column:
    """True when the tokens form one complete dict literal: no stray quote,
    brackets outside strings balance, and the text is one '{...}'."""
    toks = _col(tokens)

    def quoted(t: Column) -> Column:
        return ((t.startswith("'") | t.startswith('"')) & (F.length(t) >= 2)
                & (F.substring(t, 1, 1) == F.substring(t, -1, 1)))

    stray = F.exists(toks, lambda t: (t == "'") | (t == '"'))
    skeleton = F.translate(F.array_join(F.filter(toks, lambda t: ~quoted(t)), ""), "()", "[]")
    trimmed = F.trim(skeleton)
    # What the outermost braces hold must close by itself, else two dicts stand side by side.
    braces = F.regexp_replace(trimmed, r"[^{}]", "")
    inner = F.regexp_replace(braces, r"^\{|\}$", "")
    for _ in range(DEEPEST_DICT):
        inner = F.replace(inner, F.lit("{}"), F.lit(""))
    return (~stray & trimmed.startswith("{") & trimmed.endswith("}") & (inner == "")
            & (_count(skeleton, "{") == _count(skeleton, "}"))
            & (_count(skeleton, "[") == _count(skeleton, "]")))


def well_formed_dict(text) -> Column:
    return well_formed_tokens(literal_tokens(text))


def parse_schema(schema: StructType) -> StructType:
    """``schema`` plus the corrupt-record field the JSON reader fills."""
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])


def decode_tokens(tokens, schema: StructType) -> Column:
    """Struct of ``schema`` from literal tokens, or null when they are not a
    complete dict literal."""
    full = parse_schema(schema)
    parsed = F.from_json(tokens_to_json(tokens), full, JSON_OPTIONS)
    ok = well_formed_tokens(tokens) & parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
    return F.when(ok, parsed.dropFields(CORRUPT))


def decode_literal(text, schema: StructType) -> Column:
    """Struct of ``schema`` decoded from Python-literal dict text, or null when
    the text is not a complete dict literal."""
    return decode_tokens(literal_tokens(text), schema)


def _well_formed_list(tokens) -> Column:
    toks = _col(tokens)

    def quoted(t: Column) -> Column:
        return ((t.startswith("'") | t.startswith('"')) & (F.length(t) >= 2)
                & (F.substring(t, 1, 1) == F.substring(t, -1, 1)))

    stray = F.exists(toks, lambda t: (t == "'") | (t == '"'))
    skeleton = F.translate(F.array_join(F.filter(toks, lambda t: ~quoted(t)), ""), "()", "[]")
    trimmed = F.trim(skeleton)
    return (~stray & trimmed.startswith("[") & trimmed.endswith("]")
            & (_count(skeleton, "[") == _count(skeleton, "]")))


def decode_literal_list(text, element: DataType = StringType()) -> Column:
    """Array decoded from Python-literal list text; missing, malformed or
    non-list text gives an empty array."""
    tokens = literal_tokens(text)
    parsed = F.from_json(tokens_to_json(tokens), ArrayType(element), JSON_OPTIONS)
    ok = _well_formed_list(tokens) & parsed.isNotNull()
    return F.when(ok, parsed).otherwise(F.array().cast(ArrayType(element)))


def decode_literal_record(text, schema: StructType) -> Column:
    """Struct decoded from Python-literal dict text; missing or malformed text
    gives an empty record (every field null)."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.coalesce(decode_literal(text, schema), empty)


def decode_legacy_table(df, schemas: dict):
    """Convert Python-literal text columns of ``df`` to typed columns.

    ``schemas`` maps a column name to an ``ArrayType`` (list text) or a
    ``StructType`` (dict text); other columns are kept as they are.
    """
    cols = []
    for name in df.columns:
        target = schemas.get(name)
        if isinstance(target, ArrayType):
            cols.append(decode_literal_list(F.col(f"`{name}`"), target.elementType).alias(name))
        elif isinstance(target, StructType):
            cols.append(decode_literal_record(F.col(f"`{name}`"), target).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


CODE_LISTS = ("monty:country_codes", "monty:hazard_codes")

# Event properties, as text so that a value of any type decodes, and their code lists.
EVENT_PROPERTIES = StructType([StructField(name, ArrayType(StringType()) if name in CODE_LISTS else StringType())
                               for name in ("datetime", "start_datetime", "end_datetime", "title", "description",
                                            "monty:corr_id", *CODE_LISTS, "monty:episode_number", "severity")])


def code_list(text) -> Column:
    """The strings of a JSON list; a plain code is a list of one, nothing an empty list."""
    text = _col(text)
    many = F.from_json(text, ArrayType(StringType()))
    one = F.when(F.length(F.trim(text)) > 0, F.array(text))
    return F.coalesce(F.when(text.startswith("["), many).otherwise(one), F.array().cast("array<string>"))
