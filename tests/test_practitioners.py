"""Whole practitioner records, for providers that are made up for the test."""

import pytest

from sluice.plans.practitioners import DEMOGRAPHIC_FIELDS, practitioner_entity

PROVIDER = {"ProviderID": "P1", "FirstName": "Ada", "LastName": "Quill", "SpouseName": "Bo Reed", "CellPhone": "555-0100",
            "DegreeID_2_Code": "MD", "LanguageID_1_Code": "EN", "NPI": "1000000001"}


@pytest.fixture
def data_dir(spark, tmp_path):
    def save(name, columns, *rows):
        values = [tuple(row.get(c) for c in columns) for row in rows]
        spark.createDataFrame(values, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/{name}.parquet")

    provider_columns = [*{c for c in DEMOGRAPHIC_FIELDS.values() if c}, "CellPhone", "Pager",
                        *[f"DegreeID_{i}_Code" for i in (1, 2, 3)], *[f"LanguageID_{i}_Code" for i in range(1, 6)]]
    save("md_provider", provider_columns, PROVIDER, {"ProviderID": "P2"})
    save("md_credential", ["CredentialID", "ProviderID", "Issued", "Renewed", "Expired", "LicenseNumber", "LicenseTypeID_Code",
                           "LicenseSubType_Code", "LicensureBoardID_Code", "State", "StateProfessionID", "InUse"],
         {"CredentialID": "C1", "ProviderID": "P1", "LicenseTypeID_Code": "DEA", "LicenseNumber": "D-7"},
         {"CredentialID": "C2", "ProviderID": "P1", "LicenseTypeID_Code": "StateProfLicense", "LicenseNumber": "S-3"},
         {"CredentialID": "C3", "ProviderID": "P1", "LicenseTypeID_Code": "dea", "LicenseNumber": "lower"})
    save("md_board", ["BoardCertificationID", "ProviderID", "SpecialtyID_Code", "SpecializationID_Code", "SpecialtyBoardID_Code",
                      "CertificationStatusID_Code", "CertificationNumber", "Lifetime", "InUse", "InitialCertificationDate",
                      "ExpirationDate", "ExamDate"],
         {"BoardCertificationID": "B1", "ProviderID": "P1", "SpecializationID_Code": "CARD"})
    save("md_reference", ["ReferenceID", "ProviderID", "DegreeEarnedID_Code", "Subject", "InUse", "StartDate", "EndDate",
                          "ReferenceSourceID"],
         {"ReferenceID": "R2", "ProviderID": "P1", "Subject": "Surgery"},
         {"ReferenceID": "R1", "ProviderID": "P1", "Subject": "Medicine", "ReferenceSourceID": "S1"},
         {"ReferenceID": "R3", "ProviderID": "nobody"})
    save("md_reference_source", ["ReferenceSourceID", "Name", "ReferenceType", "Archived"],
         {"ReferenceSourceID": "S1", "Name": "Hill College", "ReferenceType": "School", "Archived": "true"})
    save("md_alias", ["AliasID", "ProviderID", "AliasTypeID_Code", "GivenName", "FamilyName"],
         {"AliasID": "A1", "ProviderID": "P1", "AliasTypeID_Code": "PreviousName", "GivenName": "Ada", "FamilyName": "Moss"},
         {"AliasID": "A2", "ProviderID": "P1", "AliasTypeID_Code": "other", "GivenName": "Addie"})
    return str(tmp_path)


def test_practitioner_record(spark, data_dir):
    rows = {r.ProviderID: r.asDict(recursive=True) for r in practitioner_entity(spark, data_dir).collect()}
    ada, blank = rows["P1"], rows["P2"]
    assert (ada["GivenName"], ada["DomesticPartnerName"], ada["FullName"], ada["SSN"]) == ("Ada", "Bo Reed", "", None)
    assert ada["crosswalks"]["value"] == "P1"
    assert ada["SystemIdentifier"] == [{"SystemIdentifierType": "ProviderID", "SystemIdentifierValue": "P1"}]
    assert [p["Number"] for p in ada["Phone"]] == ["555-0100", None]
    assert ada["Credential"] == [{"CredentialCode": "MD", "CredentialRank": "2"}]
    assert [i["ManagedIdentifierValue"] for i in ada["ManagedIdentifier"]] == ["S-3", "D-7", "1000000001", None, None, None]
    assert [b["BoardCertificationSpecialtyCode"] for b in ada["BoardCertification"]] == ["CARD"]
    assert [(e["SubjectOfStudy"], e["EducationInstitution"], e["ReferenceSourceArchivedFlag"]) for e in ada["Education"]] == [
        ("Medicine", "Hill College", "true"), ("Surgery", None, None)]
    assert ada["Alias"] == [{"AliasNameTypeCode": "PreviousName", "AliasGivenName": "Ada", "AliasFamilyName": "Moss",
                             "AliasMiddleName": ""}]
    assert len(blank["ManagedIdentifier"]) == 4
    assert [blank[c] for c in ("Credential", "BoardCertification", "Education", "Alias")] == [[], [], [], []]
