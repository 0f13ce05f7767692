from rainledger.cli import main

main()
