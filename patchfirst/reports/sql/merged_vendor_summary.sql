WITH entries AS (
    SELECT * REPLACE (canonical_vendor AS vendor_project)
    FROM ${kev_risk_ranked}
    LEFT JOIN ${vendor_name_groups} USING (vendor_project)
)
SELECT * FROM ${vendor_exposure}
