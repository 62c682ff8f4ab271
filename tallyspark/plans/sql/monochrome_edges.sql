-- The rows whose ends share a color.
SELECT ((1237 * (u % 8191 + 8191) + 4099) % 8191 % 4)::INTEGER AS color, u, v
FROM graph_edges
WHERE color = (1237 * (v % 8191 + 8191) + 4099) % 8191 % 4
