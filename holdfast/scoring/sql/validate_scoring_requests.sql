-- uses: checked_requests
SELECT * EXCLUDE (received_at, payload) FROM checked_requests
