from tillgraph.cli import main

main()
