"""Builders of small landed filings for tests. All names and values are made up for the tests."""

from filingscope import schemas


def person(pid, first="Ann", last="Lee"):
    return {"id": pid, "prefix": None, "first_name": first, "middle_name": None, "last_name": last, "suffix": None}


def activity(code="TRD", text="Canadian lumber tariffs", entities=((1, "Senate"),), lobbyists=((7, None, True),)):
    return {
        "general_issue_code": code, "general_issue_code_display": None, "description": text,
        "foreign_entity_issues": None,
        "government_entities": None if entities is None else [{"id": i, "name": n} for i, n in entities],
        "lobbyists": None if lobbyists is None else [
            {"covered_position": pos, "new": new, "lobbyist": None if pid is None else person(pid)}
            for pid, pos, new in lobbyists],
    }


def arrival(run, page, pos, uuid, posted="2024-01-10T12:00:00-05:00", registrant=(1, "11", "Firm LLC"),
            client=("100", "Acme Corp.", "NY"), activities=(), income="1000.00", year=2023, period="fourth_quarter",
            ftype="Q4"):
    reg = None if registrant is None else {
        "id": registrant[0], "house_registrant_id": registrant[1], "name": registrant[2], "description": None,
        "address_1": None, "address_2": None, "city": None, "state": None, "zip": None, "country": None,
        "ppb_country": None, "contact_name": None, "dt_updated": None}
    cli = None if client is None else {
        "id": client[0], "client_id": 1, "name": client[1], "general_description": None,
        "client_government_entity": None, "client_self_select": None, "state": client[2], "country": "USA",
        "ppb_state": None, "ppb_country": None, "effective_date": None}
    return {
        "run_no": run, "page_no": page, "position": pos, "filing_uuid": uuid, "filing_type": ftype,
        "filing_type_display": None, "filing_year": year, "filing_period": period, "filing_period_display": None,
        "filing_document_url": None, "dt_posted": posted, "termination_date": None, "income": income,
        "expenses": None, "expenses_method": None, "posted_by_name": None, "registrant": reg, "client": cli,
        "lobbying_activities": None if activities is None else list(activities),
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ARRIVAL)
