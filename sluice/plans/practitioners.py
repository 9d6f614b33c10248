"""Practitioner jobs: a provider's education records, other names and identifiers, and one nested record.

Child rows are gathered per provider first, with partial aggregation, and then
left-joined to the providers: every join has one row per provider on its right
side, and children whose provider is unknown give nothing. Text is copied
unchanged and nulls stay null; '' stands only in fields that have no source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.entities import Col, crosswalk, ranked_list, system_identifiers, to_column
from sluice.plans.masterdata import (CREDENTIAL_ROUTES, DEGREE_COLUMNS, LANGUAGE_COLUMNS, MANAGED_ID_LABELS, SOURCE,
                                     board_rows)
from sluice.sources.tables import read_table

SOURCE_FIELDS = {  # education field: column of the school or hospital
    "EducationInstitution": "Name", "EducationTypeCode": "ReferenceType", "ReferenceSourceArchivedFlag": "Archived",
}
REFERENCE_FIELDS = {  # education field: column of the reference
    "ReferenceInUseFlag": "InUse", "SubjectOfStudy": "Subject", "AcademicDegreeCode": "DegreeEarnedID_Code",
    "AcademicDegreeStartDate": "StartDate", "AcademicDegreeEndDate": "EndDate",
}
ALIAS_TYPES = ["OTHER", "PreviousName"]
LICENCE_LABELS = {"StateProfLicense": "State Professional License",
                  "DEA": "Drug Enforcement Agency Number",
                  "CDSCSR": "Controlled Dangerous Substance License Number"}
LICENCE_FIELDS = {  # identifier field: column of the credential (None: no source)
    "ManagedIdentifierValue": "LicenseNumber", "StateProfessionalLicenseTypeCode": "LicenseSubType_Code",
    "IssuingAuthority": "LicensureBoardID_Code", "Profession": "StateProfessionID", "State": "State",
    "InitialIssueDate": "Issued", "EffectiveDate": None, "RenewalDate": "Renewed", "ExpirationDate": "Expired",
    "CredentialInUseFlag": "InUse",
}
IDENTIFIER_FIELDS = ["ManagedIdentifierType", *LICENCE_FIELDS]
REGISTRY_NUMBERS = dict(zip(MANAGED_ID_LABELS, ["NPI", "MedicareNumber", "MedicaidNumber", "TaxID"]))
DEMOGRAPHIC_FIELDS = {  # practitioner field: md_provider column (None: no source)
    "ProviderID": "ProviderID", "GivenName": "FirstName", "FamilyName": "LastName", "MiddleName": "MiddleName",
    "FullName": None, "DOB": "BirthDate", "AdministrativeGenderCode": "GenderID_Code", "SSN": "SSN",
    "NameSuffixCode": "SuffixID_Code", "FieldofLicensureCode": "FieldOfLicensureID_Code",
    "PreferredName": "PreferredName", "NamePrefixCode": "PrefixID_Code", "RaceCode": "RaceID_Code",
    "EthnicityCode": "EthnicityID_Code", "DomesticPartnerName": "SpouseName",
    "MaritalStatusCode": "MaritalStatusID_Code", "DeceasedFlag": "Deceased", "DeathDate": "DeceasedDate",
    "NPI": "NPI", "MedicareNumber": "MedicareNumber", "MedicaidNumber": "MedicaidNumber", "TaxID": "TaxID",
    "Status": None,
}


def _named(sources: dict[str, str | None]) -> list[Column]:
    return [(F.col(src) if src else F.lit("")).alias(name) for name, src in sources.items()]


def _as_maps(items: Column, fields: list[str]) -> Column:
    return F.transform(items, lambda r: F.create_map(*[x for f in fields for x in (F.lit(f), r[f])]))


def _gathered(children: DataFrame, order: list[Column], item: Column, name: str) -> DataFrame:
    """``ProviderID`` and ``name``: each provider's items, sorted by ``order``."""
    keyed = F.struct(*[o.alias(f"_{i}") for i, o in enumerate(order)], item.alias("item"))
    return (children.groupBy("ProviderID").agg(F.sort_array(F.collect_list(keyed)).alias("_sorted"))
            .select("ProviderID", F.col("_sorted.item").alias(name)))


def _with_lists(providers: DataFrame, *lists: DataFrame) -> DataFrame:
    """Providers with one more column per list frame; a provider without items gets []."""
    for items in lists:
        name = items.columns[1]
        providers = (providers.join(items, "ProviderID", "left")
                     .withColumn(name, F.coalesce(F.col(name), F.array().cast(items.schema[name].dataType))))
    return providers


def education_records(references: DataFrame, sources: DataFrame) -> DataFrame:
    """Per provider with references: their records, by ReferenceID, with what is known of the school."""
    schools = sources.select("ReferenceSourceID", *_named(SOURCE_FIELDS))
    records = references.select("ProviderID", "ReferenceID", "ReferenceSourceID", *_named(REFERENCE_FIELDS)).join(
        schools, "ReferenceSourceID", "left")
    fields = [*SOURCE_FIELDS, *REFERENCE_FIELDS]
    gathered = _gathered(records, [F.col("ReferenceID")], F.struct(*fields), "Education")
    return gathered.select("ProviderID", _as_maps(F.col("Education"), fields).alias("Education"))


def education_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider with its list of education records."""
    return _with_lists(read_table(spark, data_dir, "md_provider").select("ProviderID"),
                       education_records(read_table(spark, data_dir, "md_reference"),
                                         read_table(spark, data_dir, "md_reference_source")))


def alias_records(aliases: DataFrame) -> DataFrame:
    """Per provider with such rows: other and previous names, by AliasID."""
    item = F.struct(*_named({"AliasNameTypeCode": "AliasTypeID_Code", "AliasGivenName": "GivenName",
                             "AliasFamilyName": "FamilyName", "AliasMiddleName": None}))
    return _gathered(aliases.where(F.col("AliasTypeID_Code").isin(ALIAS_TYPES)), [F.col("AliasID")], item, "Alias")


def alias_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider with its list of other and previous names."""
    return _with_lists(read_table(spark, data_dir, "md_provider").select("ProviderID"),
                       alias_records(read_table(spark, data_dir, "md_alias")))


def licence_identifiers(credentials: DataFrame) -> DataFrame:
    """Per provider with routed credentials: their identifiers, by route, then by CredentialID."""
    route = F.array_position(F.array(*map(F.lit, CREDENTIAL_ROUTES)), F.col("LicenseTypeID_Code"))
    labels = F.array(*[F.lit(LICENCE_LABELS[r]) for r in CREDENTIAL_ROUTES])
    item = F.struct(F.get(labels, route - 1).alias("ManagedIdentifierType"), *_named(LICENCE_FIELDS))
    return _gathered(credentials.where(F.col("LicenseTypeID_Code").isin(CREDENTIAL_ROUTES)),
                     [route, F.col("CredentialID")], item, "ManagedIdentifier")


def _with_identifiers(providers: DataFrame, credentials: DataFrame) -> DataFrame:
    """Adds ``ManagedIdentifier``: routed credentials, then the four numbers in ``numbers``."""
    return (_with_lists(providers, licence_identifiers(credentials))
            .withColumn("ManagedIdentifier", _as_maps(F.concat("ManagedIdentifier", "numbers"), IDENTIFIER_FIELDS))
            .drop("numbers"))


def registry_identifiers() -> Column:
    """The provider's four registry numbers as identifiers, also where a number is null."""
    blank = [F.lit("").alias(f) for f in IDENTIFIER_FIELDS[2:]]
    return F.array(*[F.struct(F.lit(label).alias("ManagedIdentifierType"), F.col(number).alias("ManagedIdentifierValue"),
                              *blank) for label, number in REGISTRY_NUMBERS.items()])


def practitioner_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider with one list of licences, drug registrations and registry numbers."""
    providers = read_table(spark, data_dir, "md_provider")
    return _with_identifiers(providers.select("ProviderID", registry_identifiers().alias("numbers")),
                             read_table(spark, data_dir, "md_credential"))


def practitioner_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per provider: demographics, source keys, phones, and the lists of degrees,
    languages, identifiers, board certifications, education and other names."""
    def phone(kind, column):
        return F.struct(F.lit(kind).alias("PhoneType"), F.col(column).alias("Number"),
                        F.lit("").alias("Extension"), F.lit("").alias("Rank"))

    base = read_table(spark, data_dir, "md_provider").select(
        *_named(DEMOGRAPHIC_FIELDS),
        to_column(crosswalk(SOURCE, "ProviderID")).alias("crosswalks"),
        to_column(system_identifiers("ProviderID")).alias("SystemIdentifier"),
        F.array(phone("Mobile", "CellPhone"), phone("Pager", "Pager")).alias("Phone"),
        ranked_list(DEGREE_COLUMNS, "CredentialCode", "CredentialRank").alias("Credential"),
        ranked_list(LANGUAGE_COLUMNS, "LanguageSpokenCode", "LanguageSpokenRank").alias("LanguageSpoken"),
        registry_identifiers().alias("numbers"))
    boards = board_rows(read_table(spark, data_dir, "md_board"))
    certifications = _gathered(boards, [F.col("BoardCertificationID")],
                               F.struct(*[c for c in boards.columns if c != "ProviderID"]), "BoardCertification")
    return _with_lists(
        _with_identifiers(base, read_table(spark, data_dir, "md_credential")), certifications,
        education_records(read_table(spark, data_dir, "md_reference"),
                          read_table(spark, data_dir, "md_reference_source")),
        alias_records(read_table(spark, data_dir, "md_alias")))


# What the jobs return, as DuckDB statements.

def _map_sql(values: dict[str, str]) -> str:
    return f"MAP {{{', '.join(f'{name!r}: {value}' for name, value in values.items())}}}"


_EDUCATION = _map_sql({n: f"s.{c}" for n, c in SOURCE_FIELDS.items()} | {n: f"r.{c}" for n, c in REFERENCE_FIELDS.items()})

EDUCATION_HISTORY_SQL = f"""
SELECT p.ProviderID, coalesce(list({_EDUCATION} ORDER BY r.ReferenceID) FILTER (r.ReferenceID IS NOT NULL), []) AS Education
FROM md_provider p LEFT JOIN md_reference r ON r.ProviderID = p.ProviderID
LEFT JOIN md_reference_source s ON s.ReferenceSourceID = r.ReferenceSourceID
GROUP BY p.ProviderID
"""

ALIAS_LIST_SQL = """
SELECT p.ProviderID, coalesce(list({'AliasNameTypeCode': a.AliasTypeID_Code, 'AliasGivenName': a.GivenName,
  'AliasFamilyName': a.FamilyName, 'AliasMiddleName': ''} ORDER BY a.AliasID) FILTER (a.AliasID IS NOT NULL), []) AS Alias
FROM md_provider p LEFT JOIN md_alias a ON a.ProviderID = p.ProviderID AND a.AliasTypeID_Code IN ('OTHER', 'PreviousName')
GROUP BY p.ProviderID
"""

_LICENCE = _map_sql({"ManagedIdentifierType": "c.label"} | {n: f"c.{col}" if col else "''" for n, col in LICENCE_FIELDS.items()})
_NUMBERS = ", ".join(_map_sql({"ManagedIdentifierType": f"'{label}'", "ManagedIdentifierValue": f"any_value(p.{number})"}
                              | {f: "''" for f in IDENTIFIER_FIELDS[2:]}) for label, number in REGISTRY_NUMBERS.items())

PRACTITIONER_IDENTIFIERS_SQL = f"""
WITH routes(code, place, label) AS (VALUES ('StateProfLicense', 1, 'State Professional License'),
  ('DEA', 2, 'Drug Enforcement Agency Number'), ('CDSCSR', 3, 'Controlled Dangerous Substance License Number')),
c AS (SELECT * FROM md_credential JOIN routes ON code = LicenseTypeID_Code)
SELECT p.ProviderID, list_concat(
  coalesce(list({_LICENCE} ORDER BY c.place, c.CredentialID) FILTER (c.CredentialID IS NOT NULL), []),
  [{_NUMBERS}]) AS ManagedIdentifier
FROM md_provider p LEFT JOIN c ON c.ProviderID = p.ProviderID GROUP BY p.ProviderID
"""
