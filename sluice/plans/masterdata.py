"""Master-data jobs: nested location and organization entities, code dimensions, credential
routing, board certifications, data-quality splits and typed tables.

All md_* columns are text; values are copied unchanged, nulls stay null and
target fields with no source are ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import utc_instant
from sluice.operators.entities import (BLANK, Col, Const, Items, crosswalk, map_fields, ranked_list, record,
                                       system_identifiers)
from sluice.operators.entities import code_dimension as dimension_codes
from sluice.operators.hierarchy import rolled_up
from sluice.operators.relational import merge_side_row as merge_side, route_by_value, take_rows, union_all
from sluice.operators.typed import ColumnSpec, project_by_spec, write_typed_table
from sluice.sinks.tables import write_table
from sluice.sources.tables import read_table
from sluice.plans.sites import extract

SOURCE = "REG"  # source system label used in every crosswalk
RUN_ID = "run-0001"
RUN_TIME = "2024-04-01 00:00:00"

# ---------------------------------------------------------------- locations

def _zip(column: str):
    return record(PostalCode=Col(column), Zip5=BLANK, Zip4=BLANK)


ADDRESS_TO_LOCATION = {
    "AddressLine1": Col("Address"), "AddressLine2": Col("Address2"), "City": Col("City"),
    "StateProvince": Col("State"), "Country": Col("CountryID_Code"),
    "SubAdministrativeArea": Col("CountyID_Code"), "PublishToExternalDirectoryFlag": Col("PubAddrExtDir"),
    "PublishToExternalDirectoryPrimaryFlag": Col("PubAddrExtPrim"), "AddressInUse": Col("InUse"),
    "SystemIdentifier": system_identifiers("AddressID", "ProviderID"),
    "crosswalks": crosswalk(SOURCE, "AddressID"), "Zip": _zip("Zip"),
}


def _site_ids():
    return Items((record(SystemIdentifierType=Const("SiteID"), SystemIdentifierValue=Col("site_id")),
                  record(SystemIdentifierType=Const("EntityID"), SystemIdentifierValue=Col("entity_id"))))


SITE_TO_LOCATION = {
    "AddressLine1": Col("address1"), "AddressLine2": Col("address2"), "City": Col("city"),
    "StateProvince": Col("state_province"), "Country": BLANK, "SubAdministrativeArea": Col("county_id_code"),
    "PublishToExternalDirectoryFlag": BLANK, "PublishToExternalDirectoryPrimaryFlag": BLANK,
    "AddressInUse": Col("in_use"), "SystemIdentifier": _site_ids(),
    "crosswalks": crosswalk(SOURCE, "site_id"), "Zip": _zip("postal_code"),
}


def location_entity(spark: SparkSession, data_dir: str, site_extract: int = 2) -> DataFrame:
    """Provider addresses and registry sites mapped to one location shape and unioned (no dedup)."""
    addresses = map_fields(read_table(spark, data_dir, "md_address"), ADDRESS_TO_LOCATION)
    sites = map_fields(extract(spark, data_dir, site_extract), SITE_TO_LOCATION)
    return union_all(addresses, sites)


# ------------------------------------------------------------ organizations

# Managed identifier labels, in order, for the NPI, Medicare, Medicaid and tax id columns.
MANAGED_ID_LABELS = ["National Provider Identifier", "Provider Transaction Access Number",
                     "Medicaid Number", "Taxpayer Identification Number"]
_MANAGED_BLANKS = ["IssuingAuthority", "State", "InitialIssueDate", "EffectiveDate", "RenewalDate",
                   "ExpirationDate"]


def managed_identifiers(columns: list[str | None]) -> Items:
    """Items (label, value, six blanks) for the four id columns; ``None`` columns give one blank item."""
    if columns == [None]:
        return Items((record(ManagedIdentifierType=BLANK, ManagedIdentifierValue=BLANK,
                             **{b: BLANK for b in _MANAGED_BLANKS}),))
    return Items(tuple(record(ManagedIdentifierType=Const(label), ManagedIdentifierValue=Col(c),
                              **{b: BLANK for b in _MANAGED_BLANKS})
                       for label, c in zip(MANAGED_ID_LABELS, columns)))


def _org(name, type_code, code, entity_in_use, site_in_use, archived, pcmh, ids, key, managed):
    return {
        "OrganizationName": name, "OrganizationTypeCode": type_code, "OrganizationCode": code,
        "EntityInUseFlag": entity_in_use, "SiteInUseFlag": site_in_use, "FacilityArchivedFlag": archived,
        "PatientCenteredMedicalHomeFlag": pcmh, "Status": BLANK, "DoingBusinessAs": BLANK,
        "Email": record(EmailType=BLANK, Email=BLANK), "SystemIdentifier": ids,
        "crosswalks": crosswalk(SOURCE, key), "ManagedIdentifier": managed,
    }


FACILITY_TO_ORG = _org(Col("Comments"), Const("Facility"), Col("Code"), BLANK, BLANK, Col("Archived"), BLANK,
                       system_identifiers("FacilityID"), "FacilityID", managed_identifiers([None]))
ENTITY_TO_ORG = _org(Col("Name"), Const("Entity"), BLANK, Col("InUse"), BLANK, BLANK, BLANK,
                     system_identifiers("ParentEntityID", "EntityID"), "EntityID",
                     managed_identifiers(["NPI", "MedicareNumber", "MedicaidNumber", "TaxIDNumber"]))
SITE_TO_ORG = _org(Col("name"), Col("site_type_code"), BLANK, BLANK, Col("in_use"), BLANK, Col("pcmh_id_code"),
                   _site_ids(), "site_id",
                   managed_identifiers(["npi", "medicare_number", "medicaid_number", "tax_id_number"]))


def organization_entity(spark: SparkSession, data_dir: str, site_extract: int = 2) -> DataFrame:
    """Facilities, organizations and registry sites mapped to one organization shape and unioned."""
    return union_all(map_fields(read_table(spark, data_dir, "md_facility"), FACILITY_TO_ORG),
                     map_fields(read_table(spark, data_dir, "md_entity"), ENTITY_TO_ORG),
                     map_fields(extract(spark, data_dir, site_extract), SITE_TO_ORG))


def organization_rollup(spark: SparkSession, data_dir: str, site_extract: int = 2) -> DataFrame:
    """Where each organization stands in its hierarchy, and how many organizations and registry sites are beneath it.

    Shows which top organization a record belongs to, how large each organization is with all that it
    owns, and (by a null top) whose parents run in a circle and need correcting.
    """
    parents = read_table(spark, data_dir, "md_entity").select(F.col("EntityID").alias("id"), F.col("ParentEntityID").alias("parent"))
    sites = extract(spark, data_dir, site_extract).select(F.col("entity_id").alias("id"), F.col("site_id").alias("item"))
    return rolled_up(parents, sites).select(F.col("id").alias("EntityID"), F.col("top").alias("top_entity_id"), "level",
                                            F.col("beneath").alias("organizations"), F.col("items").alias("sites"))


ORGANIZATION_ROLLUP_SQL = """
WITH RECURSIVE org AS MATERIALIZED (SELECT EntityID AS id, max(ParentEntityID) AS parent FROM md_entity GROUP BY 1),
chain(id, above) AS (
  SELECT id, id FROM org
  UNION SELECT c.id, p.id FROM chain c JOIN org o ON o.id = c.above JOIN org p ON p.id = o.parent),
place AS (
  SELECT c.id, max(c.above) FILTER (WHERE o.parent IS NULL OR o.parent NOT IN (SELECT id FROM org)) AS top, count(*) - 1 AS steps
  FROM chain c JOIN org o ON o.id = c.above GROUP BY 1),
beneath AS (
  SELECT c.above AS id, count(DISTINCT c.id) - 1 AS organizations, count(DISTINCT s.site_id) AS sites
  FROM chain c LEFT JOIN site_extracts s ON s.entity_id = c.id AND s.extract_no = 2 GROUP BY 1)
SELECT id, top, CASE WHEN top IS NOT NULL THEN steps END, organizations, sites FROM place JOIN beneath USING (id)
"""


# ---------------------------------------------------------- code dimensions

CODE_DIMENSIONS = {
    "ClinicalExpertise": [f"ClinicalExpertise{i}_Code" for i in range(1, 5)],
    "Specialty": [f"Specialty{i}_Code" for i in range(1, 5)],
    "Ministry": ["MinistryAssociation_Code"],
}


def code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes of clinical expertise, specialty and ministry, each with a crosswalk."""
    return dimension_codes(read_table(spark, data_dir, "md_provider"), CODE_DIMENSIONS, SOURCE)


# -------------------------------------------------------------- credentials

CREDENTIAL_COLUMNS = ["CredentialID", "ProviderID", "Issued", "Renewed", "Expired", "LicenseNumber",
                      "LicenseTypeID_Code", "LicenseSubType_Code", "LicensureBoardID_Code", "State",
                      "StateProfessionID", "Status", "InUse", "LastUpdated"]
# Licence type codes that are routed, each to its own table.
CREDENTIAL_ROUTES = ["StateProfLicense", "DEA", "CDSCSR"]


def credential_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials whose licence type is exactly one of the routes, tagged with that route."""
    cred = read_table(spark, data_dir, "md_credential")
    return route_by_value(cred, "LicenseTypeID_Code", CREDENTIAL_ROUTES, CREDENTIAL_COLUMNS)


def run_credential_routing(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write every route to its own table in one pass (``<root>/route=<code>``)."""
    (credential_routing(spark, data_dir).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("route").parquet(root))


# --------------------------------------------------------- practitioner lists

DEGREE_COLUMNS = [f"DegreeID_{i}_Code" for i in range(1, 4)]
LANGUAGE_COLUMNS = [f"LanguageID_{i}_Code" for i in range(1, 6)]


def ranked_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: ranked degree (Credential) and language (LanguageSpoken) code lists."""
    p = read_table(spark, data_dir, "md_provider")
    return p.select("ProviderID",
                    ranked_list(DEGREE_COLUMNS, "CredentialCode", "CredentialRank").alias("Credential"),
                    ranked_list(LANGUAGE_COLUMNS, "LanguageSpokenCode", "LanguageSpokenRank")
                    .alias("LanguageSpoken"))


BOARD_FIELDS = {
    "BoardCertificationCode": "SpecialtyBoardID_Code", "BoardCertificationStatusCode": "CertificationStatusID_Code",
    "BoardCertificationNumber": "CertificationNumber", "BoardCertificationLifetimeStatus": "Lifetime",
    "BoardCertificationInUseFlag": "InUse", "BoardCertificationInitialDate": "InitialCertificationDate",
    "BoardCertificationExpirationDate": "ExpirationDate", "BoardCertificationExamDate": "ExamDate",
}


def board_rows(board: DataFrame) -> DataFrame:
    """Board certifications renamed to the entity shape; the specialty code falls back to the
    specialization code only when it is null ('' is kept)."""
    return board.select(
        "BoardCertificationID", "ProviderID",
        F.coalesce("SpecialtyID_Code", "SpecializationID_Code").alias("BoardCertificationSpecialtyCode"),
        *[F.col(src).alias(dst) for dst, src in BOARD_FIELDS.items()])


def board_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One renamed board certification row per md_board row."""
    return board_rows(read_table(spark, data_dir, "md_board"))


# ------------------------------------------------------------- side row merge

FACILITY_COLUMNS = ["FacilityID", "Code", "Comments", "Archived", "LastUpdated"]
# The shared side row merged into every facility map.
FACILITY_SIDE_ROW = {"meta_src_system_name": "registry", "Archived": "unknown"}


def merge_side_row(spark: SparkSession, data_dir: str, side: dict | None = None) -> DataFrame:
    """Each facility row as a text map, merged with one side row; the main row wins unless null."""
    side = FACILITY_SIDE_ROW if side is None else side
    fac = read_table(spark, data_dir, "md_facility")
    return fac.select("FacilityID", merge_side(fac, side, FACILITY_COLUMNS).alias("merged"))


# ------------------------------------------------------------------ typed table

CREDENTIAL_SPEC = [
    ColumnSpec("credential_id", "CredentialID", required=True, description="Credential key"),
    ColumnSpec("provider_id", "ProviderID", required=True, description="Provider holding the credential"),
    ColumnSpec("license_number", "LicenseNumber", strip=True, description="Licence or registration number"),
    ColumnSpec("license_type", "LicenseTypeID_Code", strip=True, description="Licence type code"),
    ColumnSpec("state", "State", strip=True, description="Issuing state"),
    ColumnSpec("status", "Status", strip=True, description="Credential status"),
    ColumnSpec("in_use", "InUse", kind="boolean", description="Whether the credential is in use"),
    ColumnSpec("last_updated", "LastUpdated", description="Last update as delivered"),
]


def write_typed_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials converted by the column spec (the rows the typed table receives)."""
    return project_by_spec(read_table(spark, data_dir, "md_credential"), CREDENTIAL_SPEC)


def run_write_typed_table(spark: SparkSession, data_dir: str, target: str) -> None:
    """Create the typed credential table from the spec and replace its contents."""
    write_typed_table(spark, read_table(spark, data_dir, "md_credential"), CREDENTIAL_SPEC, target)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any ``n`` organization rows, as an input cap for trial mapping runs."""
    return take_rows(read_table(spark, data_dir, "md_entity"), n)


# ------------------------------------------------------------- data quality

DQ_RULES = ["NPI", "LastName", "BirthDate"]  # rule order = attribute order in the description


def dq_failures(providers: DataFrame) -> DataFrame:
    """Adds ``failed``: the names of the attributes failing the rules, in rule order."""
    def strip(column):
        return F.regexp_replace(F.col(column), r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "")

    npi_ok = F.coalesce(strip("NPI").rlike(r"^[0-9]{10}$"), F.lit(False))
    last_ok = F.coalesce(strip("LastName") != "", F.lit(False))
    bd = strip("BirthDate")
    bd_ok = F.coalesce(bd.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(bd, "yyyy-MM-dd").isNotNull(),
                       F.lit(False))
    failed = F.array_compact(F.array(F.when(~npi_ok, F.lit("NPI")), F.when(~last_ok, F.lit("LastName")),
                                     F.when(~bd_ok, F.lit("BirthDate"))))
    return providers.withColumn("failed", failed)


def dq_split(spark: SparkSession, data_dir: str, run_id: str = RUN_ID, run_time: str = RUN_TIME,
             source: str = "md_provider") -> DataFrame:
    """One data-quality error row per provider failing at least one rule."""
    checked = dq_failures(read_table(spark, data_dir, "md_provider"))
    return dq_error_rows(checked.where(F.size("failed") > 0), run_id, run_time, source)


def dq_error_rows(invalid: DataFrame, run_id: str, run_time: str, source: str) -> DataFrame:
    return invalid.select(F.lit(run_id).alias("Run_ID"), F.col("ProviderID").alias("Error_Event_ID"),
                          utc_instant(run_time).alias("Error_Event_Timestamp"),
                          F.size("failed").cast("bigint").alias("Invalid_Attribute_CNT"),
                          F.array_join("failed", "||").alias("Error_Description"),
                          F.lit("Open").alias("Status"), F.lit(source).alias("Src_System_Name"))


def run_dq_split(spark: SparkSession, data_dir: str, out_dir: str, run_id: str,
                 run_time: str) -> None:
    """Write valid and invalid providers to their tables and append the error rows.

    The rule results are computed once and cached for the three writes.
    """
    checked = dq_failures(read_table(spark, data_dir, "md_provider")).persist()
    try:
        write_table(checked.where(F.size("failed") == 0).drop("failed"), f"{out_dir}/valid", mode="overwrite")
        invalid = checked.where(F.size("failed") > 0)
        write_table(invalid.drop("failed"), f"{out_dir}/invalid", mode="overwrite")
        write_table(dq_error_rows(invalid, run_id, run_time, "md_provider"), f"{out_dir}/dq_errors", mode="append")
    finally:
        checked.unpersist()


# ----------------------------------------------------------------- oracle SQL

_SI = "{'SystemIdentifierType': '%s', 'SystemIdentifierValue': %s}"

LOCATION_ENTITY_SQL = f"""
SELECT Address AS AddressLine1, Address2 AS AddressLine2, City, State AS StateProvince,
  CountryID_Code AS Country, CountyID_Code AS SubAdministrativeArea,
  PubAddrExtDir AS PublishToExternalDirectoryFlag, PubAddrExtPrim AS PublishToExternalDirectoryPrimaryFlag,
  InUse AS AddressInUse, [{_SI % ('AddressID', 'AddressID')}, {_SI % ('ProviderID', 'ProviderID')}] AS SystemIdentifier,
  {{'type': 'configuration/sources/REG', 'value': AddressID}} AS crosswalks,
  {{'PostalCode': Zip, 'Zip5': '', 'Zip4': ''}} AS Zip
FROM md_address
UNION ALL
SELECT address1, address2, city, state_province, '', county_id_code, '', '', in_use,
  [{_SI % ('SiteID', 'site_id')}, {_SI % ('EntityID', 'entity_id')}],
  {{'type': 'configuration/sources/REG', 'value': site_id}},
  {{'PostalCode': postal_code, 'Zip5': '', 'Zip4': ''}}
FROM site_extracts WHERE extract_no = 2
"""

_MI = ("{'ManagedIdentifierType': '%s', 'ManagedIdentifierValue': %s, 'IssuingAuthority': '', 'State': '', "
       "'InitialIssueDate': '', 'EffectiveDate': '', 'RenewalDate': '', 'ExpirationDate': ''}")


def _mi_list(cols):
    return "[" + ", ".join(_MI % (label, c) for label, c in zip(MANAGED_ID_LABELS, cols)) + "]"


ORGANIZATION_ENTITY_SQL = f"""
SELECT Comments AS OrganizationName, 'Facility' AS OrganizationTypeCode, Code AS OrganizationCode,
  '' AS EntityInUseFlag, '' AS SiteInUseFlag, Archived AS FacilityArchivedFlag,
  '' AS PatientCenteredMedicalHomeFlag, '' AS Status, '' AS DoingBusinessAs,
  {{'EmailType': '', 'Email': ''}} AS Email, [{_SI % ('FacilityID', 'FacilityID')}] AS SystemIdentifier,
  {{'type': 'configuration/sources/REG', 'value': FacilityID}} AS crosswalks,
  [{_MI % ('', "''")}] AS ManagedIdentifier
FROM md_facility
UNION ALL
SELECT Name, 'Entity', '', InUse, '', '', '', '', '', {{'EmailType': '', 'Email': ''}},
  [{_SI % ('ParentEntityID', 'ParentEntityID')}, {_SI % ('EntityID', 'EntityID')}],
  {{'type': 'configuration/sources/REG', 'value': EntityID}},
  {_mi_list(['NPI', 'MedicareNumber', 'MedicaidNumber', 'TaxIDNumber'])}
FROM md_entity
UNION ALL
SELECT name, site_type_code, '', '', in_use, '', pcmh_id_code, '', '', {{'EmailType': '', 'Email': ''}},
  [{_SI % ('SiteID', 'site_id')}, {_SI % ('EntityID', 'entity_id')}],
  {{'type': 'configuration/sources/REG', 'value': site_id}},
  {_mi_list(['npi', 'medicare_number', 'medicaid_number', 'tax_id_number'])}
FROM site_extracts WHERE extract_no = 2
"""

CODE_DIMENSION_SQL = "SELECT DISTINCT dimension, code, {'type': 'configuration/sources/REG', 'value': code} AS crosswalks FROM (" + \
    " UNION ALL ".join(f"SELECT '{d}' AS dimension, {c} AS code FROM md_provider"
                       for d, cols in CODE_DIMENSIONS.items() for c in cols) + ") WHERE code IS NOT NULL"

CREDENTIAL_ROUTING_SQL = (f"SELECT LicenseTypeID_Code AS route, {', '.join(CREDENTIAL_COLUMNS)} FROM md_credential "
                          "WHERE LicenseTypeID_Code IN ('StateProfLicense', 'DEA', 'CDSCSR')")


def _ranked_sql(cols, code, rank):
    items = ", ".join(f"{{'{code}': {c}, '{rank}': '{i}'}}" for i, c in enumerate(cols, start=1))
    return f"list_filter([{items}], lambda x: x.{code} IS NOT NULL)"


RANKED_CODES_SQL = (f"SELECT ProviderID, {_ranked_sql(DEGREE_COLUMNS, 'CredentialCode', 'CredentialRank')} AS Credential, "
                    f"{_ranked_sql(LANGUAGE_COLUMNS, 'LanguageSpokenCode', 'LanguageSpokenRank')} AS LanguageSpoken "
                    "FROM md_provider")

BOARD_CERTIFICATIONS_SQL = ("SELECT BoardCertificationID, ProviderID, coalesce(SpecialtyID_Code, SpecializationID_Code) "
                            "AS BoardCertificationSpecialtyCode, "
                            + ", ".join(f"{src} AS {dst}" for dst, src in BOARD_FIELDS.items()) + " FROM md_board")

MERGE_SIDE_ROW_SQL = """
SELECT FacilityID, map_from_entries([
  {'k': 'FacilityID', 'v': FacilityID}, {'k': 'Code', 'v': Code}, {'k': 'Comments', 'v': Comments},
  {'k': 'Archived', 'v': coalesce(Archived, 'unknown')}, {'k': 'LastUpdated', 'v': LastUpdated},
  {'k': 'meta_src_system_name', 'v': 'registry'}]) AS merged
FROM md_facility
"""

WRITE_TYPED_TABLE_ROWS_SQL = """
SELECT CredentialID AS credential_id, ProviderID AS provider_id,
  nullif(regexp_replace(LicenseNumber, '^\\s+|\\s+$', '', 'g'), '') AS license_number,
  nullif(regexp_replace(LicenseTypeID_Code, '^\\s+|\\s+$', '', 'g'), '') AS license_type,
  nullif(regexp_replace(State, '^\\s+|\\s+$', '', 'g'), '') AS state,
  nullif(regexp_replace(Status, '^\\s+|\\s+$', '', 'g'), '') AS status,
  CASE WHEN InUse IS NULL THEN NULL ELSE lower(InUse) = 'true' END AS in_use,
  LastUpdated AS last_updated
FROM md_credential
"""

DQ_SPLIT_SQL = """
WITH t AS (
  SELECT ProviderID,
    regexp_replace(NPI, '^\\s+|\\s+$', '', 'g') AS npi,
    regexp_replace(LastName, '^\\s+|\\s+$', '', 'g') AS ln,
    regexp_replace(BirthDate, '^\\s+|\\s+$', '', 'g') AS bd
  FROM md_provider
), f AS (
  SELECT ProviderID, list_filter([
    CASE WHEN coalesce(regexp_full_match(npi, '[0-9]{10}'), false) THEN NULL ELSE 'NPI' END,
    CASE WHEN coalesce(ln <> '', false) THEN NULL ELSE 'LastName' END,
    CASE WHEN coalesce(regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(bd, '%Y-%m-%d') IS NOT NULL, false) THEN NULL ELSE 'BirthDate' END
  ], lambda x: x IS NOT NULL) AS failed FROM t
)
SELECT 'run-0001' AS Run_ID, ProviderID AS Error_Event_ID, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS Error_Event_Timestamp,
  len(failed)::BIGINT AS Invalid_Attribute_CNT, array_to_string(failed, '||') AS Error_Description,
  'Open' AS Status, 'md_provider' AS Src_System_Name
FROM f WHERE len(failed) > 0
"""
