"""Display layouts of the reports: snake_case column, printed header.

Reports are computed under snake_case names (Parquet and Spark reject
duplicate or blank names); the printed headers, which repeat ('Blank'), hold
a single space or contain '#', '%' and quotes, are applied only on export.
"""

from __future__ import annotations

HEADER = [
    ("region", "Region"), ("sub_region_id", "SubRegion"), ("location_id", "Yard"),
    ("job_id", "ProjectID"), ("job_name", "ProjectName"), ("stage_name", "Project Status"),
    ("estimator_name", "SalesRep"), ("manager_name", "PM"),
]

WORK_ORDER_REPORT = HEADER + [
    ("work_order_id", "Service ID"), ("category", "Service Category ID"),
    ("service_name", "Service Name"), ("status_name", "Service Status"), ("tcd", "TCD"),
    ("completion_year", "YR CMPLT"), ("rep_area", "RepArea - ST"),
    ("crack_ft", "Sales Crack LnFt"), ("ccj_ft", "Sales CCJ LnFt"), ("act_qty", "ActQty"),
    ("est_material", "Est Material"), ("act_material", "Act Material"),
    ("pct_complete", "%CMPT"), ("task_count", "# of Tasks"),
    ("labor_hours", "Ttl Labor Hrs"), ("equipment", "# of Equip"),
    ("sub_revenue", "sub-revenue"), ("sub_cost", "sub-cost"), ("last_wo", "LastWO"),
    ("next_wo", "NextWO"),
]

SURFACE_REPORT = HEADER + [
    ("st_wo_count", "ST-# in Category"), ("st_services", "ST-Service"),
    ("st_status", "ST-ServiceStatus"), ("st_tcd", "ST-TCD"),
    ("st_completion_year", "POps Costing Year"), ("ns_inv_yr", "NS INV YR"),
    ("st_id_1", "ST-Service ID1"), ("st_rev_1", "ST-Rev 1"),
    ("st_id_2", "ST-Service ID2"), ("st_rev_2", "ST-Rev 2"),
    ("st_id_3", "ST-Service ID3"), ("st_rev_3", "ST - Rev 3"),
    ("st_ns_revenue", "ST-NS Revenue"), ("st_rep_area", "ST-RepArea"),
    ("st_act_qty", "ST-ActQty"), ("st_pct_complete", "ST-%CMPT"),
    ("st_mat_cost", "ST - Mat Cost"), ("st_total_mat_cost", "ST-Total Mat Cost"),
    ("st_task_count", "ST-# of WO's"), ("st_labor_hours", "ST-Ttl Labor Hrs"),
    ("st_labor_cost_each", "ST - Labor Cost"), ("st_labor_cost", "ST-Ttl Labor Cost"),
    ("st_equipment", "ST-# of Equip"), ("st_equip_cost_each", "ST - Equip Cost"),
    ("st_equip_cost", "ST-Ttl Equip Cost"), ("st_last_wo", "ST-LastWO"),
    ("st_next_wo", "ST-NextWO"),
    ("ss_wo_count", "SS-# in Category"), ("ss_services", "SS-Service"),
    ("ss_completion_year", "SS-YR CMPLT"), ("ss_task_count", "SS-# of WO's"),
    ("ss_labor_hours", "SS-Ttl Labor Hrs"), ("ss_labor_cost_each", "SS- Labor Cost"),
    ("ss_labor_cost", "SS-Ttl Labor Cost"), ("ss_last_wo", "SS-LastWO"),
    ("ss_next_wo", "SS-NextWO"),
    ("r_services", "R-Service"), ("r_completion_year", "R-YR CMPLT"),
    ("spacer", " "), ("st_revenue", "ST Revenue"), ("st_cost", "ST Cost"),
    ("st_gm", "ST GM"), ("st_gm_pct", "ST GM%"),
]

REPAIR_REPORT = HEADER + [
    ("r_wo_count", "R-# in Category"), ("r_services", "R-Service"), ("r_tcd", "R-TCD"),
    ("r_completion_year", "R-YR CMPLT"), ("ns_inv_yr2", "NS INV YR2"),
    ("r_id_1", "R-Service ID"), ("r_rev_1", "R-Rev1"), ("r_id_2", "R-Service ID2"),
    ("r_rev_2", "R-Rev2"), ("r_id_3", "R-Service ID3"), ("r_rev_3", "R-Rev3"),
    ("r_id_4", "R-Service ID4"), ("r_rev_4", "R-Rev4"), ("r_ns_revenue", "R-NS Revenue"),
    ("r_rep_area", "R-RepArea"), ("r_ccj", "R-CCJ"), ("r_act_qty", "R-ActQty"),
    ("r_pct_complete", "R-%CMPT"), ("r_mat_cost", "R-Mat Cost"),
    ("r_total_mat_cost", "R-Total Mat Cost"), ("r_task_count", "R-# of WO's"),
    ("r_labor_hours", "R-Ttl Labor Hrs"), ("r_labor_cost_each", "R-Labor Cost"),
    ("r_labor_cost", "R-Ttl Labor Cost"), ("r_equipment", "R-# of Equip"),
    ("r_equip_cost_each", "R-Equip Cost"), ("r_equip_cost", "R-Ttl Equip Cost"),
    ("r_last_wo", "R-LastWO"), ("r_next_wo", "R-NextWO"),
    ("s_services", "S - Services"), ("s_completion_year", "S-Yr-Cmplt"), ("spacer", " "),
    ("r_revenue", "R Revenue"), ("r_cost", "R Cost"), ("r_gm", "R GM"), ("r_gm_pct", "R GM%"),
]

COMBINED_REPORT = HEADER + [
    ("st_wo_count", "ST-# in Category"), ("st_services", "ST-Service"),
    ("st_status", "ST-ServiceStatus"), ("st_tcd", "ST-TCD"),
    ("st_completion_year", "ST-YR CMPLT"), ("st_id_list", "ST-Service ID"),
    ("st_ns_revenue", "ST-NS Revenue"), ("st_rep_area", "ST-RepArea"),
    ("st_act_qty", "ST-ActQty"), ("st_pct_complete", "ST-%CMPT"),
    ("st_total_mat_cost", "ST-Total Mat Cost"), ("st_task_count", "ST-# of WO's"),
    ("st_labor_hours", "ST-Ttl Labor Hrs"), ("st_labor_cost", "ST-Ttl Labor Cost"),
    ("st_equipment", "ST-# of Equip"), ("st_equip_cost", "ST-Ttl Equip Cost"),
    ("st_last_wo", "ST-LastWO"), ("st_next_wo", "ST-NextWO"),
    ("ss_wo_count", "SS-# in Category"), ("ss_services", "SS-Service"),
    ("ss_completion_year", "SS-YR CMPLT"), ("ss_task_count", "SS-# of WO's"),
    ("ss_labor_hours", "SS-Ttl Labor Hrs"), ("ss_labor_cost", "SS-Ttl Labor Cost"),
    ("ss_last_wo", "SS-LastWO"), ("ss_next_wo", "SS-NextWO"),
    ("r_wo_count", "R-# in Category"), ("r_services", "R-Service"), ("r_tcd", "R-TCD"),
    ("r_completion_year", "R-YR CMPLT"), ("r_id_list", "R-Service ID"),
    ("r_ns_revenue", "R-NS Revenue"), ("r_rep_area", "R-RepArea"), ("r_ccj", "R-CCJ"),
    ("r_act_qty", "R-ActQty"), ("r_pct_complete", "R-%CMPT"),
    ("r_total_mat_cost", "R-Total Mat Cost"), ("r_task_count", "R-# of WO's"),
    ("r_labor_hours", "R-Ttl Labor Hrs"), ("r_labor_cost", "R-Ttl Labor Cost"),
    ("r_equipment", "R-# of Equip"), ("r_equip_cost", "R-Ttl Equip Cost"),
    ("r_last_wo", "R-LastWO"), ("r_next_wo", "R-NextWO"),
]

MARGIN_WORKSHEET = [("blank_0", "Blank")] + HEADER + [
    ("completion_year", "YR CMPLT"), ("ns_inv_yr", "NS INV YR"), ("blank_1", "Blank"),
    ("st_revenue", "ST Revenue"), ("st_cost", "ST Cost"), ("st_gm", "ST GM"),
    ("st_gm_pct", "ST GM%"), ("blank_2", "Blank"), ("repair_rev", "Repair Rev"),
    ("repair_cost", "Repair Cost"), ("repair_gm", "Repair GM"),
    ("repair_gm_pct", "Repair GM%"), ("blank_3", "Blank"), ("ttl_revenue", "Ttl Revenue"),
    ("ttl_cost", "Ttl Cost"), ("ttl_gm", "Ttl GM"), ("ttl_gm_pct", "Ttl GM %"),
]

SERVICE_LIST = [
    ("id", "id"), ("status_name", "StatusName"), ("service_abbrev", "ServiceAbbrev"),
    ("created_at", "created_at"), ("updated_at", "updated_at"), ("deleted_at", "deleted_at"),
]

LAYOUTS = {
    "work_order_report": WORK_ORDER_REPORT,
    "surface_report": SURFACE_REPORT,
    "repair_report": REPAIR_REPORT,
    "combined_report": COMBINED_REPORT,
    "margin_worksheet": MARGIN_WORKSHEET,
    "service_list": SERVICE_LIST,
}


def columns(layout) -> list[str]:
    """Distinct snake_case columns of a layout, in order of first appearance."""
    seen: list[str] = []
    for c, _ in layout:
        if c not in seen:
            seen.append(c)
    return seen
