-- Leads without a call in the 60 minutes from their creation.
-- uses: typed_deals, typed_calls
SELECT DISTINCT id, contact_id, created_time, created_time + INTERVAL 60 MINUTES AS deadline
FROM typed_deals AS deal
WHERE id IS NOT NULL AND contact_id IS NOT NULL AND created_time IS NOT NULL AND NOT EXISTS (
    FROM typed_calls
    WHERE typed_calls.contact_id = deal.contact_id
        AND call_start_time BETWEEN deal.created_time AND deal.created_time + INTERVAL 60 MINUTES
)
