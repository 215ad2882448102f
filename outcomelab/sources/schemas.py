"""Declared schemas of the source tables.

Columns are looked up by name, case-insensitively; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

REFERRALS = "referral_data"
PATIENT_INDEX = "master_patient_index"
EMPLOYMENT = "employment_data"
EMPLOYMENT_DATES = "employment_record_dates"
PRIOR_INDEX = "patient_index_prior"
DQ_RETURNS = "dq_returns"

#: Carried by records of people who could not be identified; it stands for many of them.
PLACEHOLDER_PATIENT = 9_999_999_999

_B, _S, _I, _D, _L = T.BooleanType(), T.StringType(), T.IntegerType(), T.DateType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REFERRAL_SCHEMA = _struct(
    ("RecordNumber", _L), ("ReferralID", _L), ("LocalPatientID", _L),
    ("ReportingPeriodEndDate", _D), ("ServDischDate", _D),
    ("ReferralRequestReceivedDate", _D), ("TherapySession_FirstDate", _D),
    ("CompletedTreatment_Flag", _B), ("Caseness_Flag", _B), ("Recovery_Flag", _B),
    ("PrimaryPresentingComplaint", _S), ("CareContact_Count", _I),
)

INDEX_SCHEMA = _struct(
    ("RecordNumber", _L), ("LocalPatientID", _L), ("OrgID_Provider", _S),
    ("IndicesOfDeprivationDecile", _S), ("Age_RP_StartDate", _I), ("Gender", _S),
    ("EthnicCategory", _S),
)

EMPLOYMENT_SCHEMA = _struct(
    ("EmploymentID", _L), ("LocalPatientID", _L), ("EmployStatus", _S),
    ("WeekHoursWorked", _S), ("JSAInd", _S), ("UCInd", _S), ("BenefitRecInd", _S),
    ("SSPInd", _S), ("SelfEmployInd", _S),
)

EMPLOYMENT_DATES_SCHEMA = _struct(("EmploymentID", _L), ("RecordedDate", _D))

DQ_SCHEMA = _struct(
    ("OrgID_Provider", _S), ("ReportingPeriodEndDate", _D),
    ("submitted_at", T.TimestampType()),
    ("records", _struct(("referrals", _L), ("patients", _L))),
    ("employment", _struct(
        ("status_valid", _L), ("hours_valid", _L),
        ("benefits", _struct(("jsa_valid", _L), ("uc_valid", _L),
                             ("benefit_valid", _L), ("ssp_valid", _L))))),
)

DECLARED = {
    REFERRALS: REFERRAL_SCHEMA,
    PATIENT_INDEX: INDEX_SCHEMA,
    EMPLOYMENT: EMPLOYMENT_SCHEMA,
    EMPLOYMENT_DATES: EMPLOYMENT_DATES_SCHEMA,
    PRIOR_INDEX: INDEX_SCHEMA,
    DQ_RETURNS: DQ_SCHEMA,
}

STUDY_SOURCES = (REFERRALS, PATIENT_INDEX, EMPLOYMENT)
