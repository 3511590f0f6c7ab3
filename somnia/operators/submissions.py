"""Web-form submissions: rule checks before casting, then typed intake records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.numbers import DECIMAL_NUMBER, SIGNED_INTEGER, decimal_places, finite_double, once, trim_spaces, truncated
from somnia.spec import HEALTH, NumberRule, RecordSpec


def _number_errors(field: str, raw: Column, rule: NumberRule) -> Column:
    """The first failing rule of a numeric field, or null; decided on the decimal text.

    A short plain number that obeys its bounds needs no further look.
    """
    digits = 0 if rule.step is None else -Decimal(rule.step).as_tuple().exponent
    plain = rf"\A[0-9]{{1,9}}{'' if rule.integer or digits == 0 else rf'(\.[0-9]{{1,{digits}}})?'}\z"
    value = raw.try_cast("double")
    within = F.lit(True)
    if rule.minimum is not None:
        within &= value >= F.lit(rule.minimum)
    if rule.maximum is not None:
        within &= value <= F.lit(rule.maximum)
    fine = F.coalesce(raw.rlike(plain) & within, F.lit(False))

    def first_error(t: Column) -> Column:
        return once(F.struct(truncated(t).alias("whole"), decimal_places(t).alias("places")), lambda n: _failed_rule(field, t, rule, n))

    return F.when(~fine, once(trim_spaces(raw), first_error))


def _failed_rule(field: str, t: Column, rule: NumberRule, number: Column) -> Column:
    """The first rule that a trimmed text breaks, given its ``whole`` part and its decimal ``places``."""
    whole, places = number["whole"], number["places"]
    negative = t.startswith("-") & ((whole != 0) | whole.isNull() | (places > 0))
    checks: list[tuple[Column, str]] = [(t.isNull() | (t == ""), "missing"), (~t.rlike(DECIMAL_NUMBER), "not_number")]
    if rule.integer:
        checks.append((~t.rlike(SIGNED_INTEGER), "not_integer"))
    if rule.minimum is not None:
        checks.append((negative | (whole < F.lit(rule.minimum)), "below_min"))
    if rule.maximum is not None:
        most = F.lit(rule.maximum)
        checks.append((~negative & (whole.isNull() | (whole > most) | ((whole == most) & (places > 0))), "above_max"))
    if rule.step is not None:
        checks.append((places > -Decimal(rule.step).as_tuple().exponent, "step"))
    expr = None
    for cond, name in checks:
        expr = (F.when if expr is None else expr.when)(cond, F.lit(f"{field}:{name}"))
    return expr


def _choice_errors(field: str, raw: Column, choices: tuple[str, ...]) -> Column:
    t = trim_spaces(raw)
    return F.when(raw.isNull() | (t == ""), F.lit(f"{field}:missing")).when(
        ~raw.isin(list(choices)), F.lit(f"{field}:not_allowed")
    )


def validation_errors(spec: RecordSpec = HEALTH) -> Column:
    """An array of ``'<field>:<rule>'``, one per failing field, in form order."""
    numbers = dict(spec.form_numbers)
    choices = dict(spec.form_choices)
    parts = []
    for field in spec.form_fields:
        raw = F.col(field)
        if field in numbers:
            parts.append(_number_errors(field, raw, numbers[field]))
        elif field in choices:
            parts.append(_choice_errors(field, raw, choices[field]))
    return F.array_compact(F.array(*parts))


def validate_submissions(df: DataFrame, spec: RecordSpec = HEALTH) -> DataFrame:
    """Add ``errors`` and ``valid``; a map-only projection."""
    return df.withColumn("errors", validation_errors(spec)).withColumn("valid", F.size("errors") == 0)


def typed_fields(spec: RecordSpec = HEALTH) -> list[Column]:
    """The form fields trimmed and cast; a failed cast gives null."""
    numbers = dict(spec.form_numbers)
    out = []
    for field in spec.form_fields:
        raw = F.col(field)
        if field in numbers:
            t = trim_spaces(raw)
            if field == spec.key:
                out.append(t.try_cast("long").alias(field))
            elif numbers[field].integer:
                out.append(t.try_cast("int").alias(field))
            else:
                out.append(finite_double(t).alias(field))
        else:
            out.append(raw.alias(field))
    return out


def normalize_submissions(
    validated: DataFrame, placeholder: int | None = 0, spec: RecordSpec = HEALTH
) -> tuple[DataFrame, DataFrame]:
    """Split validated submissions into typed records and rejects.

    A record is kept when it is valid and every field casts; any failed cast
    (a value out of range for its type) rejects the whole submission.  The
    label code is the ``placeholder`` the form sends.
    """
    typed = validated.select(
        "submission_id", "submitted_at", "valid", "errors", *typed_fields(spec)
    )
    numbers = dict(spec.form_numbers)
    cast_ok = None
    for field in numbers:
        cond = F.col(field).isNotNull()
        cast_ok = cond if cast_ok is None else cast_ok & cond
    ok = F.col("valid") & cast_ok
    records = typed.where(ok).select(
        "submission_id",
        "submitted_at",
        *[F.col(f) for f in ("person_id", "age", "sleep_duration", "quality_of_sleep",
                             "physical_activity_level", "stress_level", "bmi_category",
                             "gender", "occupation", "heart_rate", "daily_steps")],
        F.lit(placeholder).cast("int").alias(spec.wire_label_code),
    )
    rejects = typed.where(~ok).select("submission_id", "submitted_at", "errors")
    return records, rejects
