-- The ordered pairs of different teams that share a member.
SELECT DISTINCT a.team, b.team AS neighbour
FROM latest_team_members a JOIN latest_team_members b ON a.email = b.email AND a.team <> b.team
