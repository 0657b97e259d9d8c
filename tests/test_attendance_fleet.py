import pytest

from parcelwise.plans import attendance as at
from parcelwise.plans import fleet as fl
from parcelwise.plans import reference_sql
from tests.oracle import assert_same

JOBS = {
    "rate_history": at.rate_history_job,
    "guaranteed_pay": at.guaranteed_pay_job,
    "manifest_attendance": at.manifest_attendance_job,
    "attendance_ranking": at.attendance_ranking_job,
    "fleet_extract": fl.fleet_extract_job,
    "driver_master": fl.driver_master_job,
    "truck_master": fl.truck_master_job,
    "trailer_carrier_master": fl.trailer_carrier_master_job,
    "document_requirements": fl.document_requirements_job,
    "document_status": fl.document_status_job,
    "entity_compliance": fl.entity_compliance_job,
    "truck_readiness": fl.truck_readiness_job,
    "driver_truck_assignment": fl.driver_truck_assignment_job,
    "document_expiry_weekly": fl.document_expiry_weekly_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(JOBS[name](spark, sf_dir), reference_sql(name), sf_dir)
