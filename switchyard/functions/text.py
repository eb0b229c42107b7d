"""Column functions for raw text: digits, CSV fields and line framing.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended Arabic-Indic (Persian) digits 0-9, then Arabic-Indic digits 0-9,
# and the ASCII digit each one stands for.
NON_ASCII_DIGITS = "۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩"
ASCII_EQUIVALENTS = "01234567890123456789"

BOM = "﻿"

# Every character that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def ascii_digits(col: Column) -> Column:
    """Replace Persian and Arabic-Indic digits by ASCII digits.

    Text with as many bytes as characters is ASCII already and stays as it is;
    looking up each of its characters would take much longer.
    """
    return F.when(F.octet_length(col) == F.char_length(col), col).otherwise(
        F.translate(col, NON_ASCII_DIGITS, ASCII_EQUIVALENTS))


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col.rlike(r"\A[0-9]+\z")


def is_integer_text(col: Column) -> Column:
    """True for an optionally signed run of ASCII digits."""
    return col.rlike(r"\A[+-]?[0-9]+\z")


def is_decimal_text(col: Column) -> Column:
    """True for a plain decimal number, optionally signed, with an exponent."""
    return col.rlike(r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")


def strip_bom(col: Column) -> Column:
    """Remove one leading UTF-8 byte-order mark."""
    return F.regexp_replace(col, "\\A" + BOM, "")


def trim_white_space(col: Column) -> Column:
    """Remove white space of any script from both ends, in time that grows with the text's length only."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def strip_trailing_cr(col: Column) -> Column:
    """Remove the carriage return a CRLF line ending leaves behind."""
    return F.when(F.endswith(col, F.lit("\r")), F.substring(col, F.lit(1), F.char_length(col) - 1)).otherwise(col)


def csv_fields(line: Column, n_fields: int) -> tuple[Column, Column]:
    """Split a CSV line into exactly ``n_fields`` unquoted text fields.

    Returns ``(ok, fields)``: ``ok`` is true when the line holds exactly that
    many fields and ``fields`` is an array of them, quotes removed. Lines
    without a double quote, by far the most common, take a plain split;
    others go through Spark's CSV parser, whatever a field's length, and have
    no array if they hold more or fewer fields.
    """
    names = [f"f{i}" for i in range(n_fields)]
    parsed = F.from_csv(line, ", ".join(f"{name} string" for name in (*names, "malformed")),
                        {"escape": '"', "columnNameOfCorruptRecord": "malformed"})
    # one opaque expression: the optimizer would otherwise parse the line once for every use of a field
    unquoted = F.transform(F.array(parsed), lambda row: F.when(
        row["malformed"].isNull(), F.array(*(F.coalesce(row[name], F.lit("")) for name in names))))[0]
    # both results come from the same array, so that a line is split once for the two
    fields = F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))
    return F.coalesce(F.size(fields) == n_fields, F.lit(False)), fields
