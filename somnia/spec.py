"""The record specification shared by training, serving and reporting.

A ``RecordSpec`` names the key, the numeric and categorical features in model
order, the label coding, the wire (JSON and CSV) names and the form rules.  The
sleep-health preset below is one instance; no operator hard-codes it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NumberRule:
    """A form rule for one numeric field: whole-number bounds (a minimum of 0 or more) and a step."""

    integer: bool
    minimum: int | None = None
    maximum: int | None = None
    step: str | None = None  # a power of ten, e.g. "0.1"


@dataclass(frozen=True)
class RecordSpec:
    key: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    # Training's label coding: code -> raw label text.
    label_codes: tuple[tuple[int, str], ...]
    # Display names of the codes, in training's coding.
    label_names: tuple[tuple[int, str], ...]
    unknown_name: str
    # Column name -> spaced wire name used in JSON records and CSV headers.
    wire_names: tuple[tuple[str, str], ...]
    wire_label_code: str
    form_fields: tuple[str, ...] = ()
    form_numbers: tuple[tuple[str, NumberRule], ...] = ()
    form_choices: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def wire(self, column: str) -> str:
        return dict(self.wire_names)[column]

    def index_column(self, column: str) -> str:
        return f"{column}_index"


# The sleep-health survey preset.
HEALTH = RecordSpec(
    key="person_id",
    numeric=(
        "age",
        "sleep_duration",
        "quality_of_sleep",
        "physical_activity_level",
        "stress_level",
        "heart_rate",
        "daily_steps",
    ),
    categorical=("gender", "occupation", "bmi_category"),
    label="sleep_disorder",
    # Training coding of the label text: None 0, Sleep Apnea 1, Insomnia 2.
    label_codes=((0, "None"), (1, "Sleep Apnea"), (2, "Insomnia")),
    # Display names of the codes; anything else decodes to "Unknown".
    label_names=((0, "No Disorder"), (1, "Sleep Apnea"), (2, "Insomnia")),
    unknown_name="Unknown",
    # Spaced field names of the survey export and of intake JSON records.
    wire_names=(
        ("person_id", "Person ID"),
        ("gender", "Gender"),
        ("age", "Age"),
        ("occupation", "Occupation"),
        ("sleep_duration", "Sleep Duration"),
        ("quality_of_sleep", "Quality of Sleep"),
        ("physical_activity_level", "Physical Activity Level"),
        ("stress_level", "Stress Level"),
        ("bmi_category", "BMI Category"),
        ("blood_pressure", "Blood Pressure"),
        ("heart_rate", "Heart Rate"),
        ("daily_steps", "Daily Steps"),
        ("sleep_disorder", "Sleep Disorder"),
        ("sleep_disorder_index", "Sleep Disorder Index"),
    ),
    wire_label_code="sleep_disorder_index",
    # Fields of the web form, in the order the form posts them.
    form_fields=(
        "person_id",
        "age",
        "sleep_duration",
        "quality_of_sleep",
        "physical_activity_level",
        "stress_level",
        "bmi_category",
        "gender",
        "occupation",
        "heart_rate",
        "daily_steps",
    ),
    # The form's numeric input rules: integer or not, minimum, maximum, step.
    form_numbers=(
        ("person_id", NumberRule(integer=True, minimum=0)),
        ("age", NumberRule(integer=True, minimum=0)),
        ("sleep_duration", NumberRule(integer=False, minimum=0, step="0.1")),
        ("quality_of_sleep", NumberRule(integer=True, minimum=1, maximum=10)),
        ("physical_activity_level", NumberRule(integer=False, minimum=0, maximum=10, step="0.1")),
        ("stress_level", NumberRule(integer=True, minimum=1, maximum=10)),
        ("heart_rate", NumberRule(integer=True, minimum=0)),
        ("daily_steps", NumberRule(integer=True, minimum=0)),
    ),
    # The form's fixed choice lists.
    form_choices=(
        ("bmi_category", ("Normal", "Overweight", "Obese")),
        ("gender", ("Male", "Female")),
        (
            "occupation",
            (
                "Accountant",
                "Doctor",
                "Engineer",
                "Lawyer",
                "Manager",
                "Nurse",
                "Pilot",
                "Sales Representative",
                "Salesperson",
                "Scientist",
                "Software Engineer",
                "Student",
                "Teacher",
            ),
        ),
    ),
)
