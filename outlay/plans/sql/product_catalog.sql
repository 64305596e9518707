SELECT product_group, min(proposal_id) AS first_proposal_id FROM proposals GROUP BY product_group
