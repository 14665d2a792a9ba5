-- What comes back from CSV is the table itself.
SELECT id, team_id, title, description, repo_url, current_status FROM project
