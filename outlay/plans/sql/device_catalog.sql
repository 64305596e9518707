SELECT device_name, min(proposal_id) AS first_proposal_id FROM proposals GROUP BY device_name
