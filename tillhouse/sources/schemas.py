"""Declared schemas of the raw tables, and validation of a DataFrame against a target schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    # Receipt and invoice lines. Rows with the same recid are duplicates.
    "factsales": """
        recid bigint, transactionid string, transdate timestamp_ntz, sinkcreatedon timestamp_ntz,
        companyid string, locationkey bigint, productkey bigint, salestype string, custaccount string,
        staffid string, primaryvendorid string, qty decimal(18,4), netsales decimal(18,4), tax decimal(18,4),
        discount decimal(18,4), cost decimal(18,4), cost_it decimal(18,4), ltclaimamount decimal(18,4),
        ltamountclaimed decimal(18,4), ltsellingprice decimal(18,4), ltbasesalesprice decimal(18,4),
        ltpromotionid string, ltofferid string, ltclaimsref string""",
    # The stock ledger, one signed movement per row. Rows with the same recid are duplicates.
    "factinventory": """
        recid bigint, transdate timestamp_ntz, sinkcreatedon timestamp_ntz, companyid string,
        locationkey bigint, warehouseid string, productkey bigint, sourcemovement string, purchasetype string,
        inventtransorigin bigint, referenceid string, apntprimaryvendorid_it string, ltitemgroupid_it string,
        netqty decimal(18,4), netcost decimal(18,4)""",
    # Current state of each purchase order line.
    "factpurchaseorder": """
        recid bigint, purchid string, companyid string, storekey bigint, inventlocationid string,
        productkey bigint, podate date, approvalstatus int, purchstatus int, ltreceivedstatus int,
        purchasetype int, intercompanyorder int, ltitemgroupid string, purchqty decimal(18,4),
        orderedqty decimal(18,4), remainpurchphysical decimal(18,4), lineamount decimal(18,4)""",
    # The monthly stock and sales statement from an independent system.
    "factscr": """
        recid bigint, refrecid bigint, finyear string, finmonth string, dataareaid string, warehouse string,
        itemid string, productkey bigint, vendid string, itemgroupid string, producttype int, deptname string,
        subdeptname string, classname string, subclassname string, brand string, qtystkend decimal(18,4),
        ancpstkstart decimal(18,4), ancpstkend decimal(18,4), ancpstkend_usd decimal(18,4),
        qtysales decimal(18,4), vspsales_usd decimal(18,4), ancpsales_usd decimal(18,4),
        ancpsalestr_usd decimal(18,4)""",
    # Stock lines from three feeds: 'current', 'monthly' and 'ageing'.
    "factstock": """
        lineid bigint, feed string, finyear string, finmonth string, company string, warehouseid string,
        storetype string, productkey bigint, productid string, department string, brand string, supplier string,
        itemgroupname string, popgradeno string, stockbracket int, stockbracketdescription string,
        wac decimal(18,4), total_stk_qty decimal(18,4), total_stk decimal(18,4), total_stk_usd decimal(18,4),
        total_prov decimal(18,4), total_prov_usd decimal(18,4), reportname string, headerrefrecid bigint,
        isincremental int, isdeleted int""",
    # The daily forecast by store and brand.
    "factforecast": """
        forecastdate date, modelrun string, warehouseid string, brand string,
        forecastsales_usd decimal(18,4), forecastmargin_usd decimal(18,4)""",
    # List prices and price agreements.
    "itemprice": """
        recid bigint, dataareaid string, itemid string, modifieddatetime timestamp_ntz, price decimal(18,4),
        moduletype int, taxitemgroupid string, inventdimid string, accountcode string, accountrelation string,
        fromdate date, todate date""",
    # One row per company, item and variant.
    "dimproduct": """
        productkey bigint, companyid string, productid string, inventdimid string, productname string,
        itembarcode string, hir1 string, hir2 string, hir3 string, hir4 string, ltbrand string, vendorid string,
        vendorname string, vendorgroup string, producttype string, itemmodelgroup string,
        productlifecyclestateid string, pgdescription string, abcflag string, returnstatus int, ishardware int,
        creationdate date, productprice decimal(18,4)""",
    # Stores and other stock locations.
    "dimstore": """
        locationkey bigint, warehouseid string, companyid string, storename string, warehousename string,
        ltshortname string, shortname string, storetype string, branddesc string""",
    # USD per unit of each company's currency.
    "dimexchangerate": "companyid string, exchangeratenew decimal(9,4)",
    # Store events for like-for-like reports.
    "dimlfl": "storecode string, eventtype string, typeperiod string, startdate date, enddate date",
    # Runs of the statement and ageing reports. Rows with the same recid are duplicates.
    "reportheader": """
        recid bigint, reportname string, dataareaid string, fromdate date, todate date,
        reportexecution string, lastexecutiondate date""",
}

# Reference tables for the stock provision, maintained manually by finance. Required only by the jobs that use them.
POLICY_SCHEMAS = {
    # Provision as a share of cost, per category and age bracket. A correction has a higher recid.
    "dimprovision": "recid bigint, category string, stockbracket int, provisionshare decimal(9,4)",
    # The subclasses classified as hardware.
    "dimhardware": "subclass string, addedon date",
}

ALL_SCHEMAS = SCHEMAS | POLICY_SCHEMAS


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns in schema order; raise on a missing column or a type mismatch.

    Nothing is cast, so an upstream schema change fails the load instead of silently changing stored values.
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"Rows do not fit the declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected_types)
