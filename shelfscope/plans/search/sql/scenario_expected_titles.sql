SELECT * FROM scenario_matches WHERE pos <= 20
