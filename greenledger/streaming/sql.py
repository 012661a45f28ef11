"""DuckDB reference queries for each stream's output table after all input has been processed."""

from greenledger.plans.emissions.sql import LATEST_REPORTS, RELEASES
from greenledger.plans.pressure.sql import PRESSURE_INDEX
from greenledger.plans.threats.sql import IMPACT_CLEAN, WITH_RECORDS
from greenledger.plans.trees.sql import FETCHED_TAXA

IMPACT_CLEAN_STREAM = IMPACT_CLEAN

SITE_THREAT_COUNTS_STREAM = f"""{WITH_RECORDS}
SELECT sitecode, count(*) AS records, count(*) FILTER (listed) AS valid_records,
       count(DISTINCT impactcode) FILTER (
           listed AND impact_type = 'N' AND occurrence = 'IN' AND intensity IN ('HIGH', 'MEDIUM', 'LOW')
       ) AS threat_codes
FROM marked GROUP BY 1
"""

RELEASE_MONTHLY_STREAM = f"""
SELECT strftime(filed, '%Y-%m') AS filing_month, nazev_typu_uniku, count(*) AS reports,
       count(*) FILTER (year(filed) - rok > 1) AS back_reports, sum(amount) AS total_amount
FROM (SELECT *, make_timestamp(epoch_us(reported_at)) AS filed FROM ({RELEASES})) GROUP BY 1, 2
"""

PRESSURE_INDEX_STREAM = f"SELECT * EXCLUDE (large_share) FROM ({PRESSURE_INDEX})"

RELEASE_DEDUP_STREAM = "SELECT DISTINCT * FROM pollutant_releases"

RELEASE_LATEST_UPSERT = LATEST_REPORTS

TAXA_REFRESH_STREAM = FETCHED_TAXA
