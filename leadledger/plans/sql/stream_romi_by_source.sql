-- The return of each source once both streams have ended.
-- uses: romi_by_source
SELECT source, revenue, spend, romi_pct FROM romi_by_source WHERE row_kind = 'item'
